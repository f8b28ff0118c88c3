WITH attrs AS (
    SELECT CASE WHEN score_date_text IS NOT NULL THEN try_strptime(score_date_text, '%Y-%m-%d')::DATE END AS score_date
    FROM epss_file_attrs
),
days AS (
    SELECT CAST(unnest(generate_series(min(score_date), max(score_date), INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM attrs HAVING min(score_date) IS NOT NULL
)
SELECT missing_date, CAST((SELECT count(*) FROM attrs WHERE score_date IS NULL) AS BIGINT) AS undated_files
FROM days
WHERE missing_date NOT IN (SELECT score_date FROM attrs WHERE score_date IS NOT NULL)
