WITH sets AS (
    SELECT cve_id, file_idx,
           list_sort(list_distinct(list(row(vendor_project, product, vulnerability_name, date_added, short_description,
                required_action, due_date, known_ransomware_use, forensic_triage_required, notes, cwes)))) AS sigs
    FROM kev_obs GROUP BY cve_id, file_idx
),
prev AS (SELECT cve_id, file_idx + 1 AS file_idx, sigs AS prev_sigs FROM sets),
both_sides AS (
    SELECT coalesce(s.cve_id, p.cve_id) AS cve_id, coalesce(s.file_idx, p.file_idx) AS file_idx, s.sigs, p.prev_sigs
    FROM sets s FULL JOIN prev p ON s.cve_id = p.cve_id AND s.file_idx = p.file_idx
),
events AS (
    SELECT cve_id, file_idx,
           CASE WHEN prev_sigs IS NULL THEN 'added' WHEN sigs IS NULL THEN 'removed'
                WHEN sigs <> prev_sigs THEN 'changed' END AS change
    FROM both_sides
    WHERE file_idx <= (SELECT max(file_idx) FROM kev_seq)
)
SELECT s._source_file AS source_file, e.cve_id, e.change, s._file_modified_at AS changed_at
FROM events e JOIN kev_seq s USING (file_idx)
WHERE e.change IS NOT NULL
