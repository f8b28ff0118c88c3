SELECT cve_id, score_date, epss_score,
       lag(score_date) OVER w AS previous_score_date,
       lag(epss_score) OVER w AS previous_score,
       epss_score - lag(epss_score) OVER w AS score_change
FROM history
WINDOW w AS (PARTITION BY cve_id ORDER BY score_date)
