WITH present AS (
    SELECT run_id, as_of_date, done_seq, cve_id, vendor_project, date_added,
           lag(done_seq) OVER (PARTITION BY cve_id ORDER BY done_seq) AS prev_done
    FROM kev_run_silver
)
SELECT run_id, as_of_date, cve_id, vendor_project, date_added
FROM present
WHERE prev_done IS NULL OR prev_done <> done_seq - 1
