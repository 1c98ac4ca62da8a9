-- uses: region_population
SELECT grid, sex, age_band,
       CAST(sum(population) AS DOUBLE) / nullif(sum(sum(population)) OVER (PARTITION BY grid), 0) AS weight
FROM region_population
GROUP BY 1, 2, 3
