SELECT source_file, header_line, model_version,
       CASE WHEN score_date_text IS NOT NULL THEN try_strptime(score_date_text, '%Y-%m-%d')::DATE END AS score_date
FROM epss_file_attrs
