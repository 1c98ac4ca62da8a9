-- uses: panel
SELECT region_code, measure, sum(total_rate * w_national) AS st_national,
       sum(total_rate * w_reference) AS st_reference
FROM (
  SELECT region_code, measure, sex, age, sum(rate) AS total_rate,
         max(w_national) AS w_national, max(w_reference) AS w_reference
  FROM panel WHERE week_start <= DATE '2021-06-30'
  GROUP BY 1, 2, 3, 4
)
GROUP BY 1, 2
