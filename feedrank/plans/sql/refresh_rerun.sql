SELECT 'bronze.kev_raw' AS table_name, CAST((SELECT count(*) FROM kev_raw) AS BIGINT) AS row_count
UNION ALL SELECT 'bronze.epss_raw', (SELECT count(*) FROM epss_raw)
UNION ALL SELECT 'silver.kev', (SELECT count(*) FROM kev_silver)
UNION ALL SELECT 'silver.kev_quarantine', (SELECT count(*) FROM kev_checked WHERE NOT (r_valid_cve_id AND r_date_added_not_null))
UNION ALL SELECT 'silver.epss', (SELECT count(*) FROM epss_silver)
UNION ALL SELECT 'silver.epss_quarantine', (SELECT count(*) FROM epss_checked WHERE NOT (r_valid_cve_id AND r_epss_between_0_and_1))
UNION ALL SELECT 'gold.kev_risk_ranked', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'gold.vendor_summary', (SELECT count(DISTINCT coalesce(vendor_project, chr(0))) FROM enriched)
