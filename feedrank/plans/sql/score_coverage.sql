SELECT CAST((SELECT count(*) FROM kev_silver) AS BIGINT) AS catalog_ids,
       CAST((SELECT count(*) FROM kev_silver WHERE cve_id IN (SELECT cve_id FROM epss_silver)) AS BIGINT) AS scored_catalog_ids,
       CAST((SELECT count(*) FROM epss_silver) AS BIGINT) AS scored_ids,
       CAST((SELECT count(*) FROM epss_silver WHERE cve_id NOT IN (SELECT cve_id FROM kev_silver)) AS BIGINT) AS scores_outside_catalog,
       CASE WHEN (SELECT count(*) FROM kev_silver) > 0 THEN
           (SELECT count(*) FROM kev_silver WHERE cve_id IN (SELECT cve_id FROM epss_silver)) * 1.0
           / (SELECT count(*) FROM kev_silver) END::DOUBLE AS coverage
