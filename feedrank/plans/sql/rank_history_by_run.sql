WITH ranked AS (
    SELECT run_id, seq, as_of_date, cve_id, epss_score,
           CAST(row_number() OVER (PARTITION BY run_id
               ORDER BY epss_score DESC NULLS LAST, date_added DESC NULLS LAST, cve_id ASC) AS INTEGER) AS risk_rank
    FROM run_enriched
)
SELECT run_id, as_of_date, cve_id, risk_rank, epss_score,
       lag(risk_rank) OVER (PARTITION BY cve_id ORDER BY seq) AS previous_rank,
       CAST(lag(risk_rank) OVER (PARTITION BY cve_id ORDER BY seq) - risk_rank AS INTEGER) AS rank_change
FROM ranked
