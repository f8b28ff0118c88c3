SELECT risk_rank, cve_id, vendor_project, product, vulnerability_name, date_added, due_date,
       days_since_added, is_past_due, known_ransomware_use, epss_score, epss_percentile,
       epss_score_date, cwes
FROM ranked
