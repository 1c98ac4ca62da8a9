-- uses: panel
SELECT region_code, measure, age, week_start, rate,
       sum(rate) OVER (PARTITION BY region_code, measure, age ORDER BY week_start
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_rate
FROM (
  SELECT region_code, measure, age, week_start,
         CASE WHEN count(value) = count(*) THEN sum(value) END / nullif(CAST(CASE WHEN count(population) = count(*) THEN sum(population) END AS DOUBLE), 0) AS rate
  FROM panel WHERE age IN (60, 70, 80)
  GROUP BY 1, 2, 3, 4
)
