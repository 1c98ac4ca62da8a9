-- uses: cumulative_by_stratum
SELECT region_code, sex, age, cum_cases, cum_deaths, cfr,
       max(CASE WHEN sex = 'male' THEN cfr END) OVER (PARTITION BY region_code, age)
         / nullif(max(CASE WHEN sex = 'female' THEN cfr END) OVER (PARTITION BY region_code, age), 0) AS sex_ratio
FROM (
  SELECT region_code, sex, age,
         max(CASE WHEN measure = 'cases' THEN cum_rate END) AS cum_cases,
         max(CASE WHEN measure = 'deaths' THEN cum_rate END) AS cum_deaths,
         max(CASE WHEN measure = 'deaths' THEN cum_rate END) / nullif(max(CASE WHEN measure = 'cases' THEN cum_rate END), 0) AS cfr
  FROM cumulative_by_stratum
  WHERE measure IN ('cases', 'deaths')
    AND week_start = (SELECT max(week_start) FROM cumulative_by_stratum WHERE measure IN ('cases', 'deaths'))
  GROUP BY 1, 2, 3
  HAVING count(*) FILTER (WHERE measure = 'cases') > 0 AND count(*) FILTER (WHERE measure = 'deaths') > 0
)
