-- uses: panel
SELECT region_code, measure, week_start,
       sum(cum_rate * w_national) AS cum_national, sum(cum_rate * w_reference) AS cum_reference
FROM (
  SELECT *, sum(rate) OVER (PARTITION BY region_code, measure, sex, age ORDER BY week_start
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_rate
  FROM panel WHERE rate IS NOT NULL AND week_start <= DATE '2021-06-30'
)
GROUP BY 1, 2, 3
