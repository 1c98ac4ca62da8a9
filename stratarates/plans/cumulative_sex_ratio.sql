-- uses: standardized_rate_by_sex
SELECT region_code, measure, male_sum, female_sum, male_sum / nullif(female_sum, 0) AS ratio
FROM (
  SELECT region_code, measure,
         sum(st_national) FILTER (WHERE sex = 'male') AS male_sum,
         sum(st_national) FILTER (WHERE sex = 'female') AS female_sum
  FROM standardized_rate_by_sex
  WHERE measure IN ('cases', 'hosp', 'icu', 'deaths')
  GROUP BY 1, 2
)
