WITH daily AS (
    SELECT score_date, CAST(count(*) AS BIGINT) AS scored_ids,
           CAST(sum(CAST(round(epss_score * 10000000000) AS HUGEINT)) AS DOUBLE) / (count(*) * 10000000000.0) AS mean_score,
           CAST(count(*) FILTER (WHERE epss_score >= 0.5) AS DOUBLE) / count(*) AS high_share,
           list_sort(list_distinct(list(model_version))) AS model_versions
    FROM history GROUP BY score_date
)
SELECT score_date, scored_ids, CAST(mean_score AS DOUBLE) AS mean_score, high_share, model_versions,
       CAST(mean_score - lag(mean_score) OVER (ORDER BY score_date) AS DOUBLE) AS mean_change
FROM daily
