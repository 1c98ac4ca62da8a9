-- uses: annualized_snapshot
SELECT s.region_code,
       regexp_replace(g.region_name, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS region_name,
       s.measure, s.annual_national AS annual, o.deaths_annual, o.region_order
FROM annualized_snapshot s
JOIN (
  SELECT region_code, deaths_annual,
         CAST(row_number() OVER (ORDER BY deaths_annual NULLS LAST, region_code) AS INTEGER) AS region_order
  FROM (
    SELECT r.region_code, d.annual_national AS deaths_annual
    FROM (SELECT DISTINCT region_code FROM annualized_snapshot) r
    LEFT JOIN (SELECT region_code, annual_national FROM annualized_snapshot WHERE measure = 'deaths') d
      USING (region_code)
  )
) o USING (region_code)
LEFT JOIN regions g ON g.region_code = s.region_code
