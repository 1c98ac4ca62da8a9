-- uses: standardized_total
SELECT t.measure, t.region_code,
       regexp_replace(g.region_name, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS region_name,
       t.st_national,
       CASE WHEN t.st_national IS NOT NULL THEN
         CAST(rank() OVER (PARTITION BY t.measure ORDER BY t.st_national NULLS LAST) AS DOUBLE)
         + (count(*) OVER (PARTITION BY t.measure, t.st_national) - 1) / 2.0 END AS rank,
       t.st_national / nullif(max(t.st_national) OVER (PARTITION BY t.measure), 0) * 17 AS rel_rank,
       CAST(CASE t.measure WHEN 'cases' THEN 1 WHEN 'hosp' THEN 2 WHEN 'icu' THEN 3
                           WHEN 'deaths' THEN 4 WHEN 'excess' THEN 5 END AS INTEGER) AS measure_order
FROM standardized_total t LEFT JOIN regions g ON g.region_code = t.region_code
