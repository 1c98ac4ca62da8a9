-- uses: standardized_rate
SELECT *,
  CASE WHEN week_start >= DATE '2020-01-01' AND week_start < DATE '2020-06-20' THEN 'W1'
       WHEN week_start >= DATE '2020-06-20' AND week_start < DATE '2020-11-30' THEN 'W2'
       WHEN week_start >= DATE '2020-11-30' AND week_start < DATE '2021-03-01' THEN 'W3'
       WHEN week_start >= DATE '2021-03-01' AND week_start < DATE '2021-06-09' THEN 'W4' END AS wave
FROM standardized_rate
