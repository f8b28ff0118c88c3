SELECT k.vendor_project, h.score_date, CAST(count(*) AS BIGINT) AS scored_cves,
       CASE WHEN count(h.epss_score) > 0 THEN CAST((2 * sum(CAST(round(h.epss_score * 10000000000) AS HUGEINT)) + count(h.epss_score) * 100000) // (2 * count(h.epss_score) * 100000) AS DOUBLE) / 100000.0 END AS avg_epss_score,
       max(h.epss_score) AS max_epss_score
FROM kev_silver k JOIN history h USING (cve_id)
GROUP BY k.vendor_project, h.score_date
