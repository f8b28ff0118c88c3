WITH dues AS (
    SELECT cve_id, file_idx, max(due_date) AS due
    FROM kev_obs WHERE due_date IS NOT NULL GROUP BY cve_id, file_idx
),
walked AS (
    SELECT *, lag(due) OVER (PARTITION BY cve_id ORDER BY file_idx) AS prev_due FROM dues
)
SELECT w.cve_id, s._source_file AS source_file, s._file_modified_at AS changed_at,
       w.prev_due AS old_due_date, w.due AS new_due_date, CAST(w.due - w.prev_due AS INTEGER) AS shift_days
FROM walked w JOIN kev_seq s USING (file_idx)
WHERE w.prev_due IS NOT NULL AND w.due <> w.prev_due
