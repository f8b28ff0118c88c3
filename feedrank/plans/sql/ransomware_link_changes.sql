WITH flags AS (
    SELECT cve_id, file_idx, bool_or(known_ransomware_use) AS flag
    FROM kev_obs WHERE known_ransomware_use IS NOT NULL GROUP BY cve_id, file_idx
),
walked AS (
    SELECT *, lag(file_idx) OVER w AS prev_idx, lag(flag) OVER w AS prev_flag
    FROM flags WINDOW w AS (PARTITION BY cve_id ORDER BY file_idx)
)
SELECT w.cve_id, s._source_file AS source_file, s._file_modified_at AS linked_at, p._source_file AS previous_file
FROM walked w JOIN kev_seq s ON s.file_idx = w.file_idx JOIN kev_seq p ON p.file_idx = w.prev_idx
WHERE w.flag AND NOT w.prev_flag
