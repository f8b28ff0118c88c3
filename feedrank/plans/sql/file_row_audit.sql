SELECT 'kev' AS feed, f.source_file,
       regexp_full_match(regexp_extract(f.source_file, '[^/]*$'), '.*\.csv') AS matches_pattern,
       CAST((SELECT count(*) FROM catalog_entries e WHERE e._source_file = f.source_file) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM kev_cleaned c WHERE c._source_file = f.source_file) AS BIGINT) AS chosen_rows,
       CAST((SELECT count(*) FROM kev_silver s WHERE s._source_file = f.source_file) AS BIGINT) AS kept_rows,
       CAST((SELECT count(*) FROM kev_cleaned c WHERE c._source_file = f.source_file)
          - (SELECT count(*) FROM kev_silver s WHERE s._source_file = f.source_file) AS BIGINT) AS quarantined_rows
FROM catalog_files f
UNION ALL
SELECT 'epss', f.source_file,
       regexp_full_match(regexp_extract(f.source_file, '[^/]*$'), '.*\.csv.*'),
       (SELECT count(*) FROM score_entries e WHERE e._source_file = f.source_file),
       (SELECT count(*) FROM epss_cleaned c WHERE c._source_file = f.source_file),
       (SELECT count(*) FROM epss_silver s WHERE s._source_file = f.source_file),
       (SELECT count(*) FROM epss_cleaned c WHERE c._source_file = f.source_file)
          - (SELECT count(*) FROM epss_silver s WHERE s._source_file = f.source_file)
FROM score_files f
