WITH d2 AS (SELECT max(score_date) AS d FROM history),
d1 AS (SELECT max(score_date) AS d FROM history WHERE score_date < (SELECT d FROM d2)),
pair AS (
    SELECT cve_id,
           max(CASE WHEN score_date = (SELECT d FROM d1) THEN epss_score END) AS score_before,
           max(CASE WHEN score_date = (SELECT d FROM d2) THEN epss_score END) AS score_after
    FROM history GROUP BY cve_id
),
candidates AS (
    SELECT p.cve_id, k.vendor_project, p.score_before, p.score_after, p.score_after - p.score_before AS rise
    FROM pair p JOIN kev_silver k USING (cve_id)
    WHERE p.score_before IS NOT NULL AND p.score_after IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY rise DESC, cve_id ASC) AS INTEGER) AS mover_rank,
       cve_id, vendor_project, score_before, score_after, rise
FROM candidates
ORDER BY rise DESC, cve_id ASC
LIMIT 20
