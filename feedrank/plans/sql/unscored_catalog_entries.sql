SELECT r.cve_id, r.vendor_project, r.date_added, r.risk_rank,
       CASE WHEN r.cve_id IN (SELECT cve_id FROM epss_latest) THEN 'quarantined' ELSE 'never_scored' END AS reason
FROM ranked r
WHERE r.epss_score IS NULL
