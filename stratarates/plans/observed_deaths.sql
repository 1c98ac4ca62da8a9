-- uses: observed_by_age
SELECT region_code, iso_year, iso_week, sex, age,
       CASE WHEN sex IN ('male', 'female') THEN
              CASE WHEN m + f = 0 THEN 0.0 ELSE t * deaths / (m + f) END
            ELSE deaths END AS deaths
FROM (
  SELECT *,
    max(CASE WHEN sex = 'male' THEN deaths END) OVER w AS m,
    max(CASE WHEN sex = 'female' THEN deaths END) OVER w AS f,
    max(CASE WHEN sex = 'total' THEN deaths END) OVER w AS t
  FROM observed_by_age
  WINDOW w AS (PARTITION BY region_code, iso_year, iso_week, age)
)
