WITH newest AS (
    SELECT CAST(max(f.modified_at) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM catalog_files f JOIN kev_files k ON k._source_file = f.source_file
),
listed AS (SELECT DISTINCT cve_id FROM kev_typed WHERE cve_id IS NOT NULL),
observed AS (
    SELECT h.epss_score, coalesce(s.date_added - h.score_date BETWEEN 1 AND 30, false) AS hit
    FROM history h
    LEFT JOIN kev_silver s ON s.cve_id = h.cve_id
    WHERE h.score_date <= (SELECT day FROM newest) - 30
      AND (s.cve_id IS NULL OR s.date_added > h.score_date)
      AND (s.cve_id IS NOT NULL OR h.cve_id NOT IN (SELECT cve_id FROM listed))
),
counted AS (
    SELECT t.percent,
           (SELECT count(*) FROM observed WHERE epss_score >= t.percent / 100.0::DOUBLE) AS flagged,
           (SELECT count(*) FROM observed WHERE hit AND epss_score >= t.percent / 100.0::DOUBLE) AS hits,
           (SELECT count(*) FROM observed) AS n,
           (SELECT count(*) FROM observed WHERE hit) AS n_hits
    FROM (SELECT unnest([10, 20, 30, 40, 50, 60, 70, 80, 90]) AS percent) t
)
SELECT percent AS threshold_percent, flagged, hits,
       CASE WHEN n > 0 THEN flagged / n END AS effort,
       CASE WHEN n_hits > 0 THEN hits / n_hits END AS coverage,
       CASE WHEN flagged > 0 THEN hits / flagged END AS efficiency
FROM counted
