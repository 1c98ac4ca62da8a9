-- uses: panel
SELECT region_code, measure, week_start, sex,
       sum(rate * w_national) / nullif(sum(w_national), 0) AS st_national,
       sum(rate * w_reference) / nullif(sum(w_reference), 0) AS st_reference
FROM panel
WHERE rate IS NOT NULL
GROUP BY 1, 2, 3, 4
