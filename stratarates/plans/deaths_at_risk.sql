-- uses: excess_deaths, weekly_exposures
SELECT e.region_code, e.sex, e.age, p.person_years AS p,
       CASE WHEN e.baseline IS NOT NULL THEN e.deaths END AS d, CASE WHEN e.deaths IS NOT NULL THEN e.baseline END AS b
FROM excess_deaths e
LEFT JOIN weekly_exposures p
  ON p.grid = '5y' AND p.region_code = e.region_code AND p.week_start = e.week_start AND p.sex = e.sex AND p.age_band = e.age
WHERE e.iso_year = 2020 AND e.region_code NOT IN ('XC', 'XM')
