-- uses: crosswalk, pop_rows
SELECT b.area_no, x.region_code, b.sex, b.grid, b.age_band, b.population
FROM (
  SELECT area_no, sex, grid, age_band,
         CAST(CASE WHEN count(total) = count(*) THEN sum(total) END AS BIGINT) AS population
  FROM (
    SELECT area_no, sex, '10y' AS grid, CASE WHEN age - age % 10 > 80 THEN 80 ELSE age - age % 10 END AS age_band, total FROM pop_rows
    UNION ALL
    SELECT area_no, sex, '5y' AS grid, CASE WHEN age - age % 5 > 90 THEN 90 ELSE age - age % 5 END AS age_band, total FROM pop_rows
  )
  GROUP BY 1, 2, 3, 4
) b
LEFT JOIN (SELECT DISTINCT area_no, region_code FROM crosswalk) x USING (area_no)
