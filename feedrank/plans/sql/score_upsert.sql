SELECT cve_id, epss_score, epss_percentile, score_date, model_version, _source_file, _file_modified_at
FROM epss_silver
