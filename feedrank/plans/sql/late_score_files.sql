WITH dated AS (
    SELECT a.source_file, f.landed_at,
           CASE WHEN a.score_date_text IS NOT NULL THEN try_strptime(a.score_date_text, '%Y-%m-%d')::DATE END AS score_date
    FROM epss_file_attrs a JOIN score_files f USING (source_file)
),
counted AS (
    SELECT d.source_file, d.score_date, d.landed_at,
           (SELECT count(*) FROM dated g WHERE g.score_date > d.score_date AND g.landed_at < d.landed_at) AS landed_after
    FROM dated d WHERE d.score_date IS NOT NULL
)
SELECT source_file, score_date, landed_at,
       CAST(CAST(landed_at AS DATE) - score_date AS INTEGER) AS days_late, CAST(landed_after AS BIGINT) AS landed_after
FROM counted WHERE landed_after > 0
