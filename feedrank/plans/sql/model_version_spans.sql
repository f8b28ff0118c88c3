WITH attrs AS (
    SELECT model_version,
           CASE WHEN score_date_text IS NOT NULL THEN try_strptime(score_date_text, '%Y-%m-%d')::DATE END AS score_date
    FROM epss_file_attrs
)
SELECT model_version, min(score_date) AS first_score_date, max(score_date) AS last_score_date,
       CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT score_date) AS BIGINT) AS score_days
FROM attrs GROUP BY model_version
