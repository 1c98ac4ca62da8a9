-- uses: area_population
SELECT region_code, sex, grid, age_band,
       CAST(CASE WHEN count(population) = count(*) THEN sum(population) END AS BIGINT) AS population
FROM area_population
WHERE region_code IS NOT NULL AND region_code NOT IN ('XC', 'XM')
GROUP BY 1, 2, 3, 4
