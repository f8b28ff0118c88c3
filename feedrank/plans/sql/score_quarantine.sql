SELECT * EXCLUDE (r_valid_cve_id, r_epss_between_0_and_1, r_percentile_between_0_and_1, r_score_date_not_null),
       list_filter([
           CASE WHEN NOT r_valid_cve_id THEN 'valid_cve_id' END,
           CASE WHEN NOT r_epss_between_0_and_1 THEN 'epss_between_0_and_1' END], lambda x: x IS NOT NULL) AS _failed_rules
FROM epss_checked
WHERE NOT (r_valid_cve_id AND r_epss_between_0_and_1)
