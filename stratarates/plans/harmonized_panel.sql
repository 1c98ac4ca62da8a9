-- uses: region_weekly_counts, excess_deaths, weekly_exposures, national_standard
SELECT v.region_code, v.week_start, v.sex, v.age, v.measure, v.value, p.person_years,
       v.value / nullif(p.person_years, 0) AS rate, n.weight AS w_national
FROM (
  SELECT region_code, week_start, CASE sex WHEN 'H' THEN 'male' WHEN 'M' THEN 'female' END AS sex, age, measure, value
  FROM region_weekly_counts
  UNION ALL
  SELECT region_code, week_start, sex, least(age - age % 10, 80), 'excess',
         CASE WHEN count(value) = CASE WHEN least(age - age % 10, 80) = 80 THEN 3 ELSE 2 END THEN sum(value) END
  FROM excess_deaths WHERE week_start IN (SELECT week_start FROM region_weekly_counts)
  GROUP BY region_code, week_start, sex, least(age - age % 10, 80)
) v
LEFT JOIN weekly_exposures p
  ON p.grid = '10y' AND p.region_code = v.region_code AND p.week_start = v.week_start AND p.sex = v.sex AND p.age_band = v.age
LEFT JOIN national_standard n ON n.grid = '10y' AND n.sex = v.sex AND n.age_band = v.age
WHERE v.region_code NOT IN ('XC', 'XM')
