-- uses: panel
SELECT region_code, measure, week_start, age,
       CASE WHEN r > 2 THEN 2.0 ELSE r END AS ratio
FROM (
  SELECT region_code, measure, week_start, age,
         max(CASE WHEN sex = 'male' THEN rate END) / nullif(max(CASE WHEN sex = 'female' THEN rate END), 0) AS r
  FROM panel GROUP BY 1, 2, 3, 4
  HAVING count(*) FILTER (WHERE sex = 'male') > 0 AND count(*) FILTER (WHERE sex = 'female') > 0
)
