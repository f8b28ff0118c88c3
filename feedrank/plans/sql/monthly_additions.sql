SELECT CAST(date_trunc('month', date_added) AS TIMESTAMP) AS month_added,
       CAST(count(*) AS BIGINT) AS cves_added,
       CAST(sum(CASE WHEN known_ransomware_use THEN 1 ELSE 0 END) AS BIGINT) AS ransomware_cves_added
FROM enriched
GROUP BY 1
ORDER BY 1
