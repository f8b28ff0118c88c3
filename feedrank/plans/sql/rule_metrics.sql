SELECT 'kev' AS feed, 'valid_cve_id' AS rule, 'drop' AS severity,
       CAST(count(*) FILTER (WHERE r_valid_cve_id) AS BIGINT) AS passed_rows,
       CAST(count(*) FILTER (WHERE NOT r_valid_cve_id) AS BIGINT) AS failed_rows FROM kev_checked
UNION ALL
SELECT 'kev', 'date_added_not_null', 'drop',
       count(*) FILTER (WHERE r_date_added_not_null), count(*) FILTER (WHERE NOT r_date_added_not_null) FROM kev_checked
UNION ALL
SELECT 'kev', 'vendor_not_null', 'warn',
       count(*) FILTER (WHERE r_vendor_not_null), count(*) FILTER (WHERE NOT r_vendor_not_null) FROM kev_checked
UNION ALL
SELECT 'kev', 'due_date_after_added', 'warn',
       count(*) FILTER (WHERE r_due_date_after_added), count(*) FILTER (WHERE NOT r_due_date_after_added) FROM kev_checked
UNION ALL
SELECT 'epss', 'valid_cve_id', 'drop',
       count(*) FILTER (WHERE r_valid_cve_id), count(*) FILTER (WHERE NOT r_valid_cve_id) FROM epss_checked
UNION ALL
SELECT 'epss', 'epss_between_0_and_1', 'drop',
       count(*) FILTER (WHERE r_epss_between_0_and_1), count(*) FILTER (WHERE NOT r_epss_between_0_and_1) FROM epss_checked
UNION ALL
SELECT 'epss', 'percentile_between_0_and_1', 'warn',
       count(*) FILTER (WHERE r_percentile_between_0_and_1), count(*) FILTER (WHERE NOT r_percentile_between_0_and_1) FROM epss_checked
UNION ALL
SELECT 'epss', 'score_date_not_null', 'warn',
       count(*) FILTER (WHERE r_score_date_not_null), count(*) FILTER (WHERE NOT r_score_date_not_null) FROM epss_checked
