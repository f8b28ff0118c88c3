WITH runs AS (SELECT run_id, started_at, row_number() OVER (ORDER BY started_at, run_id) AS run_seq FROM refresh_runs),
files AS (
    SELECT 'kev' AS feed, source_file, landed_at FROM catalog_files
    WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '.*\.csv')
    UNION ALL
    SELECT 'epss', source_file, landed_at FROM score_files
    WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '.*\.csv.*')
),
seen AS (
    SELECT r.run_id, r.run_seq, f.feed, f.source_file,
           min(r.run_seq) OVER (PARTITION BY f.feed, f.source_file) AS first_seq
    FROM files f JOIN runs r ON f.landed_at <= r.started_at
)
SELECT run_id, feed, source_file, run_seq = first_seq AS is_new FROM seen
