WITH v AS (SELECT * FROM history WHERE model_version IS NOT NULL),
days AS (SELECT score_date, list_sort(list_distinct(list(model_version))) AS versions FROM v GROUP BY score_date),
pairs AS (
    SELECT lag(score_date) OVER (ORDER BY score_date) AS d1, lag(versions) OVER (ORDER BY score_date) AS v1,
           score_date AS d2, versions AS v2
    FROM days
),
sw AS (
    SELECT d2 AS switch_date, d1, v1[1] AS old_version, v2[1] AS new_version
    FROM pairs WHERE d1 IS NOT NULL AND v1 <> v2 AND len(v1) = 1 AND len(v2) = 1
),
diffs AS (
    SELECT sw.switch_date, b.cve_id, a.epss_score - b.epss_score AS delta
    FROM sw JOIN v b ON b.score_date = sw.d1
            JOIN v a ON a.score_date = sw.switch_date AND a.cve_id = b.cve_id
)
SELECT sw.switch_date, sw.old_version, sw.new_version,
       CAST(count(diffs.cve_id) AS BIGINT) AS ids_compared,
       CASE WHEN count(diffs.cve_id) > 0 THEN
           CAST(sum(CAST(round(abs(delta) * 10000000000) AS HUGEINT)) AS DOUBLE) / (count(diffs.cve_id) * 10000000000.0) END AS mean_abs_change,
       CASE WHEN count(diffs.cve_id) > 0 THEN
           CAST(count(diffs.cve_id) FILTER (WHERE delta > 0) AS DOUBLE) / count(diffs.cve_id) END AS rose_share
FROM sw LEFT JOIN diffs USING (switch_date)
GROUP BY sw.switch_date, sw.old_version, sw.new_version
