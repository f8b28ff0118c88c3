SELECT 'kev' AS feed, cve_id, 'vendor_not_null' AS rule,
       'vendor_project is ' || coalesce(vendor_project, 'NULL') AS detail
FROM kev_checked WHERE r_valid_cve_id AND r_date_added_not_null AND NOT r_vendor_not_null
UNION ALL
SELECT 'kev', cve_id, 'due_date_after_added',
       'due_date ' || coalesce(CAST(due_date AS VARCHAR), 'NULL') || ' is before date_added ' || coalesce(CAST(date_added AS VARCHAR), 'NULL')
FROM kev_checked WHERE r_valid_cve_id AND r_date_added_not_null AND NOT r_due_date_after_added
UNION ALL
SELECT 'epss', cve_id, 'percentile_between_0_and_1',
       'epss_percentile ' || CASE WHEN isnan(epss_percentile) THEN 'NaN' ELSE CAST(epss_percentile AS VARCHAR) END || ' is outside [0, 1]'
FROM epss_checked WHERE r_valid_cve_id AND r_epss_between_0_and_1 AND NOT r_percentile_between_0_and_1
UNION ALL
SELECT 'epss', cve_id, 'score_date_not_null', 'score_date is NULL in ' || _source_file
FROM epss_checked WHERE r_valid_cve_id AND r_epss_between_0_and_1 AND NOT r_score_date_not_null
