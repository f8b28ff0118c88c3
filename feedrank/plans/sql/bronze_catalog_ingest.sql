SELECT cveID, vendorProject, product, vulnerabilityName, dateAdded, shortDescription, requiredAction,
       dueDate, knownRansomwareCampaignUse, forensicTriage, notes, cwes, _source_file, _file_modified_at
FROM kev_raw
