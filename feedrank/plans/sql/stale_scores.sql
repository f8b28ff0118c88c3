SELECT cve_id, risk_rank, epss_score, epss_score_date,
       CAST((SELECT max(epss_score_date) FROM ranked) - epss_score_date AS INTEGER) AS days_behind
FROM ranked
WHERE epss_score IS NOT NULL
  AND (epss_score_date IS NULL OR epss_score_date < (SELECT max(epss_score_date) FROM ranked))
