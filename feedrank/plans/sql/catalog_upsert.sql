SELECT cve_id, vendor_project, product, vulnerability_name, date_added, due_date,
       known_ransomware_use, forensic_triage_required, cwes, _source_file, _file_modified_at
FROM kev_silver
