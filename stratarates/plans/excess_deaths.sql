-- uses: observed_deaths, seasonal_baseline, region_population
SELECT o.region_code, o.iso_year, o.iso_week,
       CAST(make_date(o.iso_year, 1, 4) - CAST(isodow(make_date(o.iso_year, 1, 4)) - 1 AS INTEGER) + CAST((o.iso_week - 1) * 7 AS INTEGER) AS DATE) AS week_start,
       o.sex, o.age, o.deaths, b.baseline, o.deaths - b.baseline AS value, p.population,
       (o.deaths - b.baseline) / nullif(CAST(p.population AS DOUBLE), 0) AS rate
FROM observed_deaths o
LEFT JOIN seasonal_baseline b
  ON b.region_code = o.region_code AND b.iso_week = o.iso_week AND b.sex = o.sex AND b.age = o.age
LEFT JOIN (SELECT * FROM region_population WHERE grid = '5y') p
  ON p.region_code = o.region_code AND p.sex = o.sex AND p.age_band = o.age
WHERE o.iso_year >= 2020 AND o.sex IN ('male', 'female')
