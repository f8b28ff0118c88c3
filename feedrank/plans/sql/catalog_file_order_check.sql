WITH files AS (
    SELECT source_file, modified_at,
           CASE WHEN regexp_matches(regexp_extract(source_file, '[^/]*$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE
           END AS name_date
    FROM catalog_files
    WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '.*\.csv')
),
counted AS (
    SELECT f.*, (SELECT count(*) FROM files g WHERE g.name_date > f.name_date AND g.modified_at < f.modified_at) AS n
    FROM files f
)
SELECT source_file, name_date, modified_at, coalesce(n, 0) > 0 AS out_of_order, CAST(coalesce(n, 0) AS BIGINT) AS newer_named_files
FROM counted
