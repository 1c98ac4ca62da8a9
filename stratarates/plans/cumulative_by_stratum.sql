-- uses: panel
SELECT region_code, measure, sex, age, week_start,
       sum(rate) OVER (PARTITION BY region_code, measure, sex, age ORDER BY week_start
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_rate
FROM panel WHERE rate IS NOT NULL
