-- uses: standardized_rate
SELECT s.region_code,
       regexp_replace(g.region_name, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS region_name,
       s.measure, s.week_start, s.st_national,
       s.st_national / nullif(max(s.st_national) OVER (PARTITION BY s.measure), 0) AS height,
       s.region_code IN ('PV') AS highlight,
       CAST(dense_rank() OVER (ORDER BY s.region_code) AS INTEGER) AS region_order
FROM standardized_rate s LEFT JOIN regions g ON g.region_code = s.region_code
