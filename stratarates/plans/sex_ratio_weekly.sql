-- uses: standardized_rate_by_sex
SELECT region_code, measure, week_start,
       max(CASE WHEN sex = 'male' THEN st_national END) / nullif(max(CASE WHEN sex = 'female' THEN st_national END), 0) AS ratio_national,
       max(CASE WHEN sex = 'male' THEN st_reference END) / nullif(max(CASE WHEN sex = 'female' THEN st_reference END), 0) AS ratio_reference
FROM standardized_rate_by_sex
WHERE measure IN ('cases', 'hosp', 'icu', 'deaths')
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE sex = 'male') > 0 AND count(*) FILTER (WHERE sex = 'female') > 0
