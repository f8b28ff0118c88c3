-- Cleaning chain shared by every statement: bronze rows of matching files,
-- typed columns, latest row per id, and the quality rules.
kev_files AS (
    SELECT source_file AS _source_file, modified_at AS _file_modified_at
    FROM catalog_files
    WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '.*\.csv')
),
kev_raw AS (
    SELECT e.cveID, e.vendorProject, e.product, e.vulnerabilityName, e.dateAdded,
           e.shortDescription, e.requiredAction, e.dueDate, e.knownRansomwareCampaignUse,
           e.forensicTriage, e.notes, e.cwes, e._source_file, f._file_modified_at
    FROM catalog_entries e JOIN kev_files f USING (_source_file)
),
kev_typed AS (
    SELECT
        nullif(upper(trim(translate(cveID, '‐‑‒–—―−', '-------'), ' ')), '') AS cve_id,
        nullif(trim(vendorProject, ' '), '') AS vendor_project,
        nullif(trim(product, ' '), '') AS product,
        nullif(trim(vulnerabilityName, ' '), '') AS vulnerability_name,
        CASE WHEN regexp_full_match(dateAdded, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(dateAdded, '%Y-%m-%d')::DATE END AS date_added,
        nullif(trim(shortDescription, ' '), '') AS short_description,
        nullif(trim(requiredAction, ' '), '') AS required_action,
        CASE WHEN regexp_full_match(dueDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(dueDate, '%Y-%m-%d')::DATE END AS due_date,
        CASE WHEN knownRansomwareCampaignUse IS NULL THEN NULL
             ELSE lower(trim(knownRansomwareCampaignUse, ' ')) = 'known' END AS known_ransomware_use,
        CASE WHEN forensicTriage IS NULL THEN NULL
             ELSE lower(trim(forensicTriage, ' ')) = 'yes' END AS forensic_triage_required,
        nullif(trim(notes, ' '), '') AS notes,
        list_filter(regexp_split_to_array(coalesce(cwes, ''), '\s*,\s*'), lambda x: x <> '') AS cwes,
        _source_file,
        _file_modified_at
    FROM kev_raw
),
kev_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cve_id
            ORDER BY _file_modified_at DESC NULLS LAST, _source_file DESC NULLS LAST,
                     vendor_project ASC NULLS FIRST, product ASC NULLS FIRST,
                     vulnerability_name ASC NULLS FIRST, date_added ASC NULLS FIRST,
                     short_description ASC NULLS FIRST, required_action ASC NULLS FIRST,
                     due_date ASC NULLS FIRST, known_ransomware_use ASC NULLS FIRST,
                     forensic_triage_required ASC NULLS FIRST, notes ASC NULLS FIRST,
                     cwes ASC NULLS FIRST) AS rn
        FROM kev_typed WHERE cve_id IS NOT NULL
    ) WHERE rn = 1
),
kev_cleaned AS (
    SELECT * FROM kev_latest
    UNION ALL
    SELECT * FROM kev_typed WHERE cve_id IS NULL
),
kev_checked AS (
    SELECT *,
        coalesce(cve_id IS NOT NULL AND regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false) AS r_valid_cve_id,
        coalesce(date_added IS NOT NULL, false) AS r_date_added_not_null,
        coalesce(vendor_project IS NOT NULL AND vendor_project <> '', false) AS r_vendor_not_null,
        coalesce(due_date IS NULL OR date_added IS NULL OR due_date >= date_added, false) AS r_due_date_after_added
    FROM kev_cleaned
),
kev_silver AS (
    SELECT * EXCLUDE (r_valid_cve_id, r_date_added_not_null, r_vendor_not_null, r_due_date_after_added)
    FROM kev_checked WHERE r_valid_cve_id AND r_date_added_not_null
),
epss_files AS (
    SELECT source_file, modified_at
    FROM score_files
    WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '.*\.csv.*')
),
epss_comments AS (
    SELECT source_file, line,
        nullif(regexp_extract(line, 'model_version:([^,]*)', 1), '') AS model_version,
        nullif(regexp_extract(line, 'score_date:([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS score_date_text
    FROM score_heads
    WHERE starts_with(line, '#')
),
epss_comment AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_file
            ORDER BY (model_version IS NULL AND score_date_text IS NULL), line) AS rn
        FROM epss_comments
    ) WHERE rn = 1
),
epss_file_attrs AS (
    SELECT f.source_file, f.modified_at, c.line AS header_line, c.model_version, c.score_date_text
    FROM epss_files f LEFT JOIN epss_comment c USING (source_file)
),
epss_raw AS (
    SELECT e.cve, e.epss, e.percentile, e._source_file, a.modified_at AS _file_modified_at,
           a.model_version AS _model_version, a.score_date_text AS _score_date
    FROM score_entries e JOIN epss_file_attrs a ON e._source_file = a.source_file
),
epss_typed AS (
    SELECT
        nullif(upper(trim(translate(cve, '‐‑‒–—―−', '-------'), ' ')), '') AS cve_id,
        try_cast(epss AS DOUBLE) AS epss_score,
        try_cast(percentile AS DOUBLE) AS epss_percentile,
        CASE WHEN regexp_full_match(_score_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(_score_date, '%Y-%m-%d')::DATE END AS score_date,
        _model_version AS model_version,
        _source_file,
        _file_modified_at
    FROM epss_raw
),
epss_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cve_id
            ORDER BY score_date DESC NULLS LAST, _file_modified_at DESC NULLS LAST,
                     _source_file DESC NULLS LAST, CASE WHEN epss_score BETWEEN 0 AND 1 THEN epss_score END DESC NULLS LAST,
                     epss_score DESC NULLS LAST, epss_percentile DESC NULLS LAST, model_version ASC NULLS FIRST) AS rn
        FROM epss_typed WHERE cve_id IS NOT NULL
    ) WHERE rn = 1
),
epss_cleaned AS (
    SELECT * FROM epss_latest
    UNION ALL
    SELECT * FROM epss_typed WHERE cve_id IS NULL
),
epss_checked AS (
    SELECT *,
        coalesce(cve_id IS NOT NULL AND regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false) AS r_valid_cve_id,
        coalesce(epss_score IS NOT NULL AND NOT isnan(epss_score) AND epss_score BETWEEN 0 AND 1, false) AS r_epss_between_0_and_1,
        coalesce(epss_percentile IS NULL OR (NOT isnan(epss_percentile) AND epss_percentile BETWEEN 0 AND 1), false) AS r_percentile_between_0_and_1,
        coalesce(score_date IS NOT NULL, false) AS r_score_date_not_null
    FROM epss_cleaned
),
epss_silver AS (
    SELECT * EXCLUDE (r_valid_cve_id, r_epss_between_0_and_1, r_percentile_between_0_and_1, r_score_date_not_null)
    FROM epss_checked WHERE r_valid_cve_id AND r_epss_between_0_and_1
),
enriched AS (
    SELECT k.cve_id, k.vendor_project, k.product, k.vulnerability_name, k.date_added, k.due_date,
           CAST(:as_of - k.date_added AS INTEGER) AS days_since_added,
           coalesce(k.due_date < :as_of, false) AS is_past_due,
           k.known_ransomware_use, s.epss_score, s.epss_percentile, s.score_date AS epss_score_date,
           k.cwes
    FROM kev_silver k LEFT JOIN epss_silver s USING (cve_id)
),
ranked AS (
    SELECT CAST(row_number() OVER (
               ORDER BY epss_score DESC NULLS LAST, date_added DESC NULLS LAST, cve_id ASC) AS INTEGER) AS risk_rank,
           *
    FROM enriched
),
history AS (
    SELECT cve_id, score_date, epss_score, epss_percentile, model_version, _source_file
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cve_id, score_date
            ORDER BY _file_modified_at DESC NULLS LAST, _source_file DESC NULLS LAST,
                     CASE WHEN epss_score BETWEEN 0 AND 1 THEN epss_score END DESC NULLS LAST,
                     epss_score DESC NULLS LAST, epss_percentile DESC NULLS LAST,
                     model_version ASC NULLS FIRST) AS rn
        FROM epss_typed
        WHERE cve_id IS NOT NULL AND score_date IS NOT NULL
    )
    WHERE rn = 1
      AND regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}')
      AND epss_score IS NOT NULL AND NOT isnan(epss_score) AND epss_score BETWEEN 0 AND 1
),
kev_seq AS (
    SELECT _source_file, _file_modified_at,
           row_number() OVER (ORDER BY _file_modified_at ASC NULLS FIRST, _source_file ASC) AS file_idx
    FROM kev_files
),
kev_obs AS (
    SELECT t.*, s.file_idx
    FROM kev_typed t JOIN kev_seq s USING (_source_file)
    WHERE coalesce(regexp_full_match(t.cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false)
),
kev_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT cve_id, file_idx, vendor_project, product, vulnerability_name, date_added,
               short_description, required_action, due_date, known_ransomware_use,
               forensic_triage_required, notes, cwes,
               row_number() OVER (
                   PARTITION BY cve_id, file_idx
                   ORDER BY vendor_project ASC NULLS FIRST, product ASC NULLS FIRST,
                            vulnerability_name ASC NULLS FIRST, date_added ASC NULLS FIRST,
                            short_description ASC NULLS FIRST, required_action ASC NULLS FIRST,
                            due_date ASC NULLS FIRST, known_ransomware_use ASC NULLS FIRST,
                            forensic_triage_required ASC NULLS FIRST, notes ASC NULLS FIRST,
                            cwes ASC NULLS FIRST) AS rn
        FROM kev_obs
    ) WHERE rn = 1
),
run_seq AS (
    SELECT run_id, as_of_date, started_at, finished_at,
           row_number() OVER (ORDER BY started_at, run_id) AS seq
    FROM refresh_runs
),
done_runs AS (
    SELECT *, row_number() OVER (ORDER BY seq) AS done_seq FROM run_seq WHERE finished_at IS NOT NULL
),
kev_run_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.run_id, r.seq, r.as_of_date, r.done_seq, t.*,
               row_number() OVER (
                   PARTITION BY r.run_id, t.cve_id
                   ORDER BY t._file_modified_at DESC NULLS LAST, t._source_file DESC NULLS LAST,
                            t.vendor_project ASC NULLS FIRST, t.product ASC NULLS FIRST,
                            t.vulnerability_name ASC NULLS FIRST, t.date_added ASC NULLS FIRST,
                            t.short_description ASC NULLS FIRST, t.required_action ASC NULLS FIRST,
                            t.due_date ASC NULLS FIRST, t.known_ransomware_use ASC NULLS FIRST,
                            t.forensic_triage_required ASC NULLS FIRST, t.notes ASC NULLS FIRST,
                            t.cwes ASC NULLS FIRST) AS rn
        FROM kev_typed t
        JOIN catalog_files f ON f.source_file = t._source_file
        JOIN done_runs r ON f.landed_at <= r.started_at
        WHERE t.cve_id IS NOT NULL
    ) WHERE rn = 1
),
epss_run_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.run_id, t.*,
               row_number() OVER (
                   PARTITION BY r.run_id, t.cve_id
                   ORDER BY t.score_date DESC NULLS LAST, t._file_modified_at DESC NULLS LAST,
                            t._source_file DESC NULLS LAST, CASE WHEN t.epss_score BETWEEN 0 AND 1 THEN t.epss_score END DESC NULLS LAST,
                            t.epss_score DESC NULLS LAST, t.epss_percentile DESC NULLS LAST, t.model_version ASC NULLS FIRST) AS rn
        FROM epss_typed t
        JOIN score_files f ON f.source_file = t._source_file
        JOIN done_runs r ON f.landed_at <= r.started_at
        WHERE t.cve_id IS NOT NULL
    ) WHERE rn = 1
),
kev_run_silver AS (
    SELECT * FROM kev_run_latest
    WHERE coalesce(regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false) AND date_added IS NOT NULL
),
epss_run_silver AS (
    SELECT * FROM epss_run_latest
    WHERE coalesce(regexp_full_match(cve_id, 'CVE-[0-9]{4}-[0-9]{4,}'), false)
      AND epss_score IS NOT NULL AND NOT isnan(epss_score) AND epss_score BETWEEN 0 AND 1
),
run_enriched AS (
    SELECT k.run_id, k.seq, k.as_of_date, k.done_seq, k.cve_id, k.vendor_project, k.date_added, k.due_date,
           k.known_ransomware_use, coalesce(k.due_date < k.as_of_date, false) AS is_past_due,
           s.epss_score, s.score_date AS epss_score_date
    FROM kev_run_silver k LEFT JOIN epss_run_silver s ON s.run_id = k.run_id AND s.cve_id = k.cve_id
),
