SELECT * EXCLUDE (r_valid_cve_id, r_date_added_not_null, r_vendor_not_null, r_due_date_after_added),
       list_filter([
           CASE WHEN NOT r_valid_cve_id THEN 'valid_cve_id' END,
           CASE WHEN NOT r_date_added_not_null THEN 'date_added_not_null' END], lambda x: x IS NOT NULL) AS _failed_rules
FROM kev_checked
WHERE NOT (r_valid_cve_id AND r_date_added_not_null)
