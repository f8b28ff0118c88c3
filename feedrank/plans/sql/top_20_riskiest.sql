SELECT risk_rank, cve_id, vendor_project, product, vulnerability_name,
       CAST(round(CAST(epss_score AS DECIMAL(18, 10)), 4) AS DOUBLE) AS epss_score,
       CAST(round(CAST(epss_percentile AS DECIMAL(18, 10)), 4) AS DOUBLE) AS epss_percentile,
       known_ransomware_use, date_added, due_date, days_since_added, is_past_due
FROM ranked
WHERE risk_rank <= 20
ORDER BY risk_rank
