WITH figures AS (
    SELECT run_id,
           CAST(count(*) AS BIGINT) AS total_kev_cves,
           CAST(sum(CASE WHEN known_ransomware_use THEN 1 ELSE 0 END) AS BIGINT) AS ransomware_cves,
           CAST(sum(CASE WHEN is_past_due THEN 1 ELSE 0 END) AS BIGINT) AS past_due_cves,
           CAST(sum(CASE WHEN epss_score >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS high_epss_cves,
           max(epss_score_date) AS epss_as_of
    FROM run_enriched GROUP BY run_id
)
SELECT d.run_id, d.as_of_date, CAST(coalesce(f.total_kev_cves, 0) AS BIGINT) AS total_kev_cves,
       f.ransomware_cves, f.past_due_cves, f.high_epss_cves, f.epss_as_of
FROM done_runs d LEFT JOIN figures f USING (run_id)
