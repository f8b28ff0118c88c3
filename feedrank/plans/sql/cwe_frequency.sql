WITH items AS (
    SELECT cve_id, known_ransomware_use, epss_score, unnest(list_distinct(cwes)) AS cwe
    FROM enriched
)
SELECT cwe,
       CAST(count(*) AS BIGINT) AS cve_count,
       CAST(sum(CASE WHEN known_ransomware_use THEN 1 ELSE 0 END) AS BIGINT) AS ransomware_count,
       CASE WHEN count(epss_score) > 0 THEN
           CAST((2 * sum(CAST(round(epss_score * 10000000000) AS HUGEINT)) + count(epss_score) * 100000)
                // (2 * count(epss_score) * 100000) AS DOUBLE) / 100000.0
       END AS avg_epss_score
FROM items
GROUP BY cwe
