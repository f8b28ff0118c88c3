SELECT risk_rank, cve_id, vendor_project, epss_score, epss_score_date, known_ransomware_use, is_past_due
FROM ranked
WHERE epss_score >= 0.5
ORDER BY risk_rank
