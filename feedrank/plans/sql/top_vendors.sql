WITH summary AS (
    SELECT vendor_project,
           CAST(count(*) AS BIGINT) AS exploited_vuln_count,
           CAST(sum(CAST(known_ransomware_use AS INTEGER)) AS BIGINT) AS ransomware_vuln_count,
           CAST(sum(CAST(is_past_due AS INTEGER)) AS BIGINT) AS past_due_count,
           CASE WHEN count(epss_score) > 0 THEN
               CAST((2 * sum(CAST(round(epss_score * 10000000000) AS HUGEINT)) + count(epss_score) * 100000)
                    // (2 * count(epss_score) * 100000) AS DOUBLE) / 100000.0
           END AS avg_epss_score,
           max(epss_score) AS max_epss_score
    FROM enriched
    GROUP BY vendor_project
)
SELECT * FROM summary
ORDER BY exploited_vuln_count DESC, vendor_project ASC NULLS LAST
LIMIT 25
