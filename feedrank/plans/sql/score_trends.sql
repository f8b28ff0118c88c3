WITH t AS (
    SELECT cve_id, min(score_date) AS first_score_date, max(score_date) AS last_score_date,
           arg_min(epss_score, score_date) AS first_score, arg_max(epss_score, score_date) AS last_score,
           min(epss_score) AS min_score, max(epss_score) AS max_score, CAST(count(*) AS BIGINT) AS days_scored
    FROM history
    WHERE cve_id IN (SELECT cve_id FROM kev_silver)
    GROUP BY cve_id
)
SELECT cve_id, first_score_date, last_score_date, first_score, last_score, min_score, max_score,
       last_score - first_score AS net_change, days_scored
FROM t
