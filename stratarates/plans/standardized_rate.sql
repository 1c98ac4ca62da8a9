-- uses: panel
SELECT region_code, measure, week_start, CAST(isoyear(week_start) AS INTEGER) AS iso_year,
       CAST(week(week_start) AS INTEGER) AS iso_week,
       sum(rate * w_national) AS st_national, sum(rate * w_reference) AS st_reference
FROM panel
WHERE rate IS NOT NULL AND week_start <= DATE '2021-06-30'
GROUP BY region_code, measure, week_start
