SELECT * FROM (VALUES
    ('kev_risk_ranked', 1, 'risk_rank', 'int', true),
    ('kev_risk_ranked', 2, 'cve_id', 'string', true),
    ('kev_risk_ranked', 3, 'vendor_project', 'string', true),
    ('kev_risk_ranked', 4, 'product', 'string', true),
    ('kev_risk_ranked', 5, 'vulnerability_name', 'string', true),
    ('kev_risk_ranked', 6, 'date_added', 'date', true),
    ('kev_risk_ranked', 7, 'due_date', 'date', true),
    ('kev_risk_ranked', 8, 'days_since_added', 'int', true),
    ('kev_risk_ranked', 9, 'is_past_due', 'boolean', true),
    ('kev_risk_ranked', 10, 'known_ransomware_use', 'boolean', true),
    ('kev_risk_ranked', 11, 'epss_score', 'double', true),
    ('kev_risk_ranked', 12, 'epss_percentile', 'double', true),
    ('kev_risk_ranked', 13, 'epss_score_date', 'date', true),
    ('kev_risk_ranked', 14, 'cwes', 'array<string>', true),
    ('vendor_summary', 1, 'vendor_project', 'string', true),
    ('vendor_summary', 2, 'exploited_vuln_count', 'bigint', true),
    ('vendor_summary', 3, 'avg_epss_score', 'double', true),
    ('vendor_summary', 4, 'max_epss_score', 'double', true),
    ('vendor_summary', 5, 'ransomware_vuln_count', 'bigint', true),
    ('vendor_summary', 6, 'past_due_count', 'bigint', true),
    ('vendor_summary', 7, 'latest_date_added', 'date', true)
) AS cols(table_name, position, column_name, data_type, has_comment)
