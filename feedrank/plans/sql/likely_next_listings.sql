SELECT s.cve_id, s.epss_score, s.score_date,
       (SELECT min(h.score_date) FROM history h
        WHERE h.cve_id = s.cve_id
          AND NOT EXISTS (SELECT 1 FROM history l
                          WHERE l.cve_id = h.cve_id AND l.score_date >= h.score_date AND l.epss_score < 0.5)
       ) AS high_since
FROM epss_silver s
WHERE s.epss_score >= 0.5
  AND s.cve_id NOT IN (SELECT cve_id FROM kev_typed WHERE cve_id IS NOT NULL)
