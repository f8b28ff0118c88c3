WITH typed AS (
    SELECT _source_file, nullif(upper(trim(translate(cve, '‐‑‒–—―−', '-------'), ' ')), '') AS cve_id,
           try_cast(epss AS DOUBLE) AS e, try_cast(percentile AS DOUBLE) AS pct
    FROM epss_raw
),
candidates AS (
    SELECT * FROM typed
    WHERE coalesce(regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false)
      AND e IS NOT NULL AND NOT isnan(e) AND e BETWEEN 0 AND 1
      AND pct IS NOT NULL AND NOT isnan(pct) AND pct BETWEEN 0 AND 1
),
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY _source_file, cve_id ORDER BY e DESC, pct DESC) AS rn FROM candidates
    ) WHERE rn = 1
),
diffs AS (
    SELECT _source_file,
           abs(pct - CAST(count(*) OVER (PARTITION BY _source_file ORDER BY e RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                   / count(*) OVER (PARTITION BY _source_file)) AS diff
    FROM kept
),
stats AS (
    SELECT _source_file, count(*) AS rows_checked, count(*) FILTER (WHERE diff > 0.005) AS mismatches, max(diff) AS max_abs_diff
    FROM diffs GROUP BY _source_file
)
SELECT f.source_file, CAST(coalesce(s.rows_checked, 0) AS BIGINT) AS rows_checked,
       CAST(coalesce(s.mismatches, 0) AS BIGINT) AS mismatches, s.max_abs_diff
FROM epss_files f LEFT JOIN stats s ON s._source_file = f.source_file
