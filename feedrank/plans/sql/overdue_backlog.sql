SELECT cve_id, vendor_project, due_date, CAST(:as_of - due_date AS INTEGER) AS days_overdue,
       epss_score, known_ransomware_use, risk_rank
FROM ranked
WHERE is_past_due
ORDER BY days_overdue DESC, risk_rank
