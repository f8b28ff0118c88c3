WITH kev_rows AS (
    SELECT run_id, cve_id, date_added, due_date, vendor_project FROM kev_run_latest
    UNION ALL
    SELECT r.run_id, t.cve_id, t.date_added, t.due_date, t.vendor_project
    FROM kev_typed t JOIN catalog_files f ON f.source_file = t._source_file
    JOIN done_runs r ON f.landed_at <= r.started_at
    WHERE t.cve_id IS NULL
),
epss_rows AS (
    SELECT run_id, cve_id, epss_score, epss_percentile, score_date FROM epss_run_latest
    UNION ALL
    SELECT r.run_id, t.cve_id, t.epss_score, t.epss_percentile, t.score_date
    FROM epss_typed t JOIN score_files f ON f.source_file = t._source_file
    JOIN done_runs r ON f.landed_at <= r.started_at
    WHERE t.cve_id IS NULL
),
fails AS (
    SELECT run_id, 'kev' AS feed, 'valid_cve_id' AS rule, NOT coalesce(regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false) AS failed FROM kev_rows
    UNION ALL SELECT run_id, 'kev', 'date_added_not_null', date_added IS NULL FROM kev_rows
    UNION ALL SELECT run_id, 'kev', 'vendor_not_null', NOT coalesce(vendor_project IS NOT NULL AND vendor_project <> '', false) FROM kev_rows
    UNION ALL SELECT run_id, 'kev', 'due_date_after_added', NOT coalesce(due_date IS NULL OR date_added IS NULL OR due_date >= date_added, false) FROM kev_rows
    UNION ALL SELECT run_id, 'epss', 'valid_cve_id', NOT coalesce(regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false) FROM epss_rows
    UNION ALL SELECT run_id, 'epss', 'epss_between_0_and_1', NOT coalesce(epss_score IS NOT NULL AND NOT isnan(epss_score) AND epss_score BETWEEN 0 AND 1, false) FROM epss_rows
    UNION ALL SELECT run_id, 'epss', 'percentile_between_0_and_1', NOT coalesce(epss_percentile IS NULL OR (NOT isnan(epss_percentile) AND epss_percentile BETWEEN 0 AND 1), false) FROM epss_rows
    UNION ALL SELECT run_id, 'epss', 'score_date_not_null', score_date IS NULL FROM epss_rows
),
rules AS (
    SELECT * FROM (VALUES ('kev', 'valid_cve_id'), ('kev', 'date_added_not_null'), ('kev', 'vendor_not_null'),
        ('kev', 'due_date_after_added'), ('epss', 'valid_cve_id'), ('epss', 'epss_between_0_and_1'),
        ('epss', 'percentile_between_0_and_1'), ('epss', 'score_date_not_null')) AS v(feed, rule)
),
counts AS (
    SELECT run_id, feed, rule, count(*) FILTER (WHERE failed) AS failed_rows, count(*) AS total_rows
    FROM fails GROUP BY run_id, feed, rule
)
SELECT d.run_id, d.as_of_date, r.feed, r.rule,
       CAST(coalesce(c.failed_rows, 0) AS BIGINT) AS failed_rows,
       CAST(coalesce(c.total_rows, 0) AS BIGINT) AS total_rows,
       CASE WHEN coalesce(c.total_rows, 0) > 0 THEN CAST(c.failed_rows AS DOUBLE) / c.total_rows END AS failure_rate
FROM done_runs d CROSS JOIN rules r
LEFT JOIN counts c ON c.run_id = d.run_id AND c.feed = r.feed AND c.rule = r.rule
