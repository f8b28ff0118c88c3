SELECT 'kev' AS feed, cve_id, _source_file,
       list_filter([
           CASE WHEN NOT r_valid_cve_id THEN 'valid_cve_id' END,
           CASE WHEN NOT r_date_added_not_null THEN 'date_added_not_null' END,
           CASE WHEN NOT r_vendor_not_null THEN 'vendor_not_null' END,
           CASE WHEN NOT r_due_date_after_added THEN 'due_date_after_added' END], lambda x: x IS NOT NULL) AS failed_rules
FROM kev_checked
UNION ALL
SELECT 'epss', cve_id, _source_file,
       list_filter([
           CASE WHEN NOT r_valid_cve_id THEN 'valid_cve_id' END,
           CASE WHEN NOT r_epss_between_0_and_1 THEN 'epss_between_0_and_1' END,
           CASE WHEN NOT r_percentile_between_0_and_1 THEN 'percentile_between_0_and_1' END,
           CASE WHEN NOT r_score_date_not_null THEN 'score_date_not_null' END], lambda x: x IS NOT NULL)
FROM epss_checked
