SELECT * FROM (VALUES
    ('kev_risk_ranked', NULL, 'layer', 'gold'),
    ('kev_risk_ranked', NULL, 'domain', 'vulnerability_management'),
    ('kev_risk_ranked', NULL, 'source', 'cisa_kev_and_first_epss'),
    ('kev_risk_ranked', 'epss_score', 'data_source', 'first_epss'),
    ('kev_risk_ranked', 'epss_score', 'metric_type', 'probability'),
    ('kev_risk_ranked', 'known_ransomware_use', 'data_source', 'cisa_kev'),
    ('kev_risk_ranked', 'known_ransomware_use', 'sensitivity', 'threat_intel'),
    ('vendor_summary', NULL, 'layer', 'gold'),
    ('vendor_summary', NULL, 'domain', 'vulnerability_management')
) AS tags(table_name, column_name, tag_key, tag_value)
