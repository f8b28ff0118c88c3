WITH raw AS (
    SELECT 'kev' AS feed, cveID AS raw_id FROM kev_raw
    UNION ALL
    SELECT 'epss', cve FROM epss_raw
),
counted AS (SELECT feed, raw_id, CAST(count(*) AS BIGINT) AS occurrences FROM raw GROUP BY feed, raw_id),
normal AS (
    SELECT feed, raw_id, nullif(upper(trim(translate(raw_id, '‐‑‒–—―−', '-------'), ' ')), '') AS cve_id, occurrences
    FROM counted
)
SELECT feed, raw_id, cve_id, coalesce(cve_id IS NOT NULL AND regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false) AS is_valid,
       occurrences
FROM normal
