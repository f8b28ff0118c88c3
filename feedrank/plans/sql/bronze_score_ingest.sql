SELECT cve, epss, percentile, _source_file, _file_modified_at, _model_version, _score_date
FROM epss_raw
