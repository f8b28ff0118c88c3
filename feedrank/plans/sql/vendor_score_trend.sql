WITH weekly AS (
    SELECT k.vendor_project, CAST(date_trunc('week', h.score_date) AS DATE) AS week_start,
           count(DISTINCT h.cve_id) AS scored_cves,
           round(sum(CAST(h.epss_score AS DECIMAL(18, 10))) / count(*), 5) AS mean_score
    FROM kev_silver k JOIN history h USING (cve_id)
    GROUP BY ALL
)
SELECT vendor_project, week_start, scored_cves, mean_score,
       lag(week_start) OVER w AS previous_week_start,
       round(mean_score - lag(mean_score) OVER w, 5) AS mean_change
FROM weekly
WINDOW w AS (PARTITION BY vendor_project ORDER BY week_start)
