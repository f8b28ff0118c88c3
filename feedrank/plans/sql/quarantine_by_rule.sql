WITH violations AS (
    SELECT 'kev' AS source, 'valid_cve_id' AS rule FROM kev_checked WHERE NOT r_valid_cve_id
    UNION ALL
    SELECT 'kev', 'date_added_not_null' FROM kev_checked WHERE NOT r_date_added_not_null
    UNION ALL
    SELECT 'epss', 'valid_cve_id' FROM epss_checked WHERE NOT r_valid_cve_id
    UNION ALL
    SELECT 'epss', 'epss_between_0_and_1' FROM epss_checked WHERE NOT r_epss_between_0_and_1
)
SELECT source, rule, CAST(count(*) AS BIGINT) AS rows_quarantined
FROM violations
GROUP BY source, rule
