-- uses: region_weekly_counts, region_population, national_standard, reference_standard
SELECT c.iso_year, c.iso_week, c.week_start, c.region_code, c.sex, c.age, c.measure, c.value,
       p.population, c.value / nullif(CAST(p.population AS DOUBLE), 0) AS rate,
       n.weight AS w_national, r.weight AS w_reference
FROM (
  SELECT * REPLACE (CASE sex WHEN 'H' THEN 'male' WHEN 'M' THEN 'female' ELSE sex END AS sex)
  FROM region_weekly_counts
) c
LEFT JOIN (SELECT * FROM region_population WHERE grid = '10y') p
  ON p.region_code = c.region_code AND p.sex = c.sex AND p.age_band = c.age
LEFT JOIN (SELECT * FROM national_standard WHERE grid = '10y') n ON n.sex = c.sex AND n.age_band = c.age
LEFT JOIN (SELECT * FROM reference_standard WHERE grid = '10y') r ON r.sex = c.sex AND r.age_band = c.age
