WITH walked AS (
    SELECT *,
           CASE WHEN lag(file_idx) OVER w IS NULL OR lag(file_idx) OVER w <> file_idx - 1
                  OR row(vendor_project, product, vulnerability_name, date_added, short_description,
                         required_action, due_date, known_ransomware_use, forensic_triage_required, notes, cwes)
                     IS DISTINCT FROM lag(row(vendor_project, product, vulnerability_name, date_added, short_description,
                         required_action, due_date, known_ransomware_use, forensic_triage_required, notes, cwes)) OVER w
                THEN 1 ELSE 0 END AS opens
    FROM kev_state
    WINDOW w AS (PARTITION BY cve_id ORDER BY file_idx)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY cve_id ORDER BY file_idx ROWS UNBOUNDED PRECEDING) AS version
    FROM walked
),
spans AS (
    SELECT cve_id, version, min(file_idx) AS first_idx, max(file_idx) AS last_idx FROM numbered GROUP BY cve_id, version
)
SELECT n.cve_id, n.vendor_project, n.product, n.vulnerability_name, n.date_added, n.due_date,
       n.known_ransomware_use, n.forensic_triage_required, n.cwes,
       o._file_modified_at AS valid_from, c._file_modified_at AS valid_to,
       c._file_modified_at IS NULL AS is_current, o._source_file AS opened_in_file
FROM numbered n
JOIN spans s ON s.cve_id = n.cve_id AND s.version = n.version AND s.first_idx = n.file_idx
JOIN kev_seq o ON o.file_idx = s.first_idx
LEFT JOIN kev_seq c ON c.file_idx = s.last_idx + 1
