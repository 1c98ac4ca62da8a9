-- uses: region_population
SELECT region_code, age_band AS age,
       CAST(sum(population) AS DOUBLE) / nullif(sum(sum(population)) OVER (PARTITION BY region_code), 0) AS stand
FROM region_population WHERE grid = '10y' GROUP BY 1, 2
