SELECT CASE WHEN days_since_added < 0 THEN 'future'
            WHEN days_since_added <= 30 THEN '0-30'
            WHEN days_since_added <= 90 THEN '31-90'
            WHEN days_since_added <= 180 THEN '91-180'
            WHEN days_since_added <= 365 THEN '181-365'
            ELSE 'over 365' END AS age_band,
       is_past_due,
       count(*) AS cves,
       count(*) FILTER (epss_score >= 0.5) AS high_epss_cves,
       count(*) FILTER (epss_score < 0.5) AS lower_epss_cves,
       count(*) FILTER (epss_score IS NULL) AS unscored_cves
FROM enriched
GROUP BY ALL
