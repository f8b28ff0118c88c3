WITH kev AS (
    SELECT _source_file, nullif(upper(trim(translate(cveID, '‐‑‒–—―−', '-------'), ' ')), '') AS cve_id,
           vendorProject, product, vulnerabilityName, dateAdded, shortDescription, requiredAction, dueDate,
           knownRansomwareCampaignUse, forensicTriage, notes, cwes
    FROM catalog_entries
),
kev_combos AS (
    SELECT _source_file, cve_id, count(*) AS n FROM kev WHERE cve_id IS NOT NULL
    GROUP BY _source_file, cve_id, vendorProject, product, vulnerabilityName, dateAdded, shortDescription,
             requiredAction, dueDate, knownRansomwareCampaignUse, forensicTriage, notes, cwes
),
epss AS (
    SELECT _source_file, nullif(upper(trim(translate(cve, '‐‑‒–—―−', '-------'), ' ')), '') AS cve_id, epss, percentile
    FROM score_entries
),
epss_combos AS (
    SELECT _source_file, cve_id, count(*) AS n FROM epss WHERE cve_id IS NOT NULL
    GROUP BY _source_file, cve_id, epss, percentile
)
SELECT 'kev' AS feed, _source_file AS source_file, cve_id, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM kev_combos GROUP BY _source_file, cve_id HAVING count(*) >= 2
UNION ALL
SELECT 'epss', _source_file, cve_id, count(*), sum(n)
FROM epss_combos GROUP BY _source_file, cve_id HAVING count(*) >= 2
