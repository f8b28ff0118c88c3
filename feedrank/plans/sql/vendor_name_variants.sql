WITH names AS (
    SELECT vendor_project, CAST(count(*) AS BIGINT) AS cve_count,
           trim(regexp_replace(lower(vendor_project),
                '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS folded
    FROM kev_silver
    WHERE vendor_project IS NOT NULL
    GROUP BY vendor_project
)
SELECT folded, vendor_project, cve_count
FROM names
WHERE folded IN (SELECT folded FROM names GROUP BY folded HAVING count(*) > 1)
