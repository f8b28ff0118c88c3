WITH kev AS (
    SELECT cve_id, list_sort(list(DISTINCT _source_file)) AS catalog_files,
           min(_file_modified_at) AS first_seen_at, max(_file_modified_at) AS last_seen_at
    FROM kev_typed WHERE cve_id IS NOT NULL GROUP BY cve_id
),
epss AS (
    SELECT cve_id, count(DISTINCT _source_file) AS score_files FROM epss_typed WHERE cve_id IS NOT NULL GROUP BY cve_id
)
SELECT s.cve_id, k.catalog_files, k.first_seen_at, k.last_seen_at, s._source_file AS chosen_file,
       CAST(coalesce(e.score_files, 0) AS BIGINT) AS score_files
FROM kev_silver s LEFT JOIN kev k USING (cve_id) LEFT JOIN epss e USING (cve_id)
