WITH files AS (
    SELECT source_file, header,
           ['cveID', 'vendorProject', 'product', 'vulnerabilityName', 'dateAdded', 'shortDescription',
            'requiredAction', 'dueDate', 'knownRansomwareCampaignUse', 'forensicTriage', 'notes', 'cwes'] AS expected
    FROM catalog_files
    WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '.*\.csv')
),
checked AS (
    SELECT source_file, CAST(len(header) AS INTEGER) AS column_count,
           list_filter(expected, lambda c: NOT list_contains(header, c)) AS missing_columns,
           list_filter(header, lambda c: NOT list_contains(expected, c)) AS unexpected_columns
    FROM files
)
SELECT *, CASE WHEN len(missing_columns) = 0 AND len(unexpected_columns) = 0 THEN 'current'
               WHEN missing_columns = ['forensicTriage'] AND len(unexpected_columns) = 0 THEN 'older'
               ELSE 'unknown' END AS layout
FROM checked
