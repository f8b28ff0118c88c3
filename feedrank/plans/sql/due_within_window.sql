SELECT cve_id, vendor_project, due_date, CAST(due_date - :as_of AS INTEGER) AS days_left,
       epss_score, known_ransomware_use, risk_rank
FROM ranked
WHERE due_date >= :as_of AND due_date <= :as_of + :window_days
ORDER BY due_date, risk_rank
