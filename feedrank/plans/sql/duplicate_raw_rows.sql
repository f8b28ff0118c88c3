SELECT 'kev' AS feed, _source_file AS source_file, cveID AS raw_id, CAST(count(*) AS BIGINT) AS copies
FROM catalog_entries
GROUP BY cveID, vendorProject, product, vulnerabilityName, dateAdded, shortDescription, requiredAction,
         dueDate, knownRansomwareCampaignUse, forensicTriage, notes, cwes, _source_file
HAVING count(*) >= 2
UNION ALL
SELECT 'epss', _source_file, cve, count(*)
FROM score_entries
GROUP BY cve, epss, percentile, _source_file
HAVING count(*) >= 2
