-- uses: excess_deaths, region_weekly_counts
SELECT e.region_code, e.iso_year, e.iso_week, c.week_start, e.sex, e.age, e.value, e.population, e.rate
FROM excess_deaths e
JOIN (SELECT DISTINCT iso_year, iso_week, week_start FROM region_weekly_counts) c
  ON c.iso_year = e.iso_year AND c.iso_week = e.iso_week
