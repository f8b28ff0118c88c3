WITH scored AS (
    SELECT h.cve_id, h.score_date, h.epss_score,
           lag(h.epss_score) OVER w AS crossed_from,
           max(CASE WHEN h.epss_score < 0.5 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below_before
    FROM history h
    WHERE h.cve_id IN (SELECT cve_id FROM kev_silver)
    WINDOW w AS (PARTITION BY h.cve_id ORDER BY h.score_date)
),
crossings AS (
    SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY score_date) AS rn
    FROM scored WHERE epss_score >= 0.5 AND below_before = 1
)
SELECT cve_id, score_date AS crossed_on, epss_score AS score, crossed_from FROM crossings WHERE rn = 1
