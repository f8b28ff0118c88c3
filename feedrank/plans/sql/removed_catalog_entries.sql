SELECT k.cve_id, k._source_file AS last_seen_file, k._file_modified_at AS last_seen_at
FROM kev_silver k
WHERE k.cve_id NOT IN (
    SELECT cve_id FROM kev_typed
    WHERE cve_id IS NOT NULL
      AND _source_file = (SELECT _source_file FROM kev_seq ORDER BY file_idx DESC LIMIT 1)
)
