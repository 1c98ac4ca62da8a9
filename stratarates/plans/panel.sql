-- uses: surveillance, aligned_excess, national_standard, reference_standard
SELECT u.iso_year, u.iso_week, u.week_start, u.region_code, u.sex, u.age, u.value, u.population,
       u.measure, u.rate, u.w_national, u.w_reference,
       regexp_replace(g.region_name, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS region_name
FROM (
  SELECT iso_year, iso_week, week_start, region_code, sex, age, value, population, measure, rate,
         w_national, w_reference
  FROM surveillance
  UNION ALL
  SELECT e.iso_year, e.iso_week, e.week_start, e.region_code, e.sex, e.age, e.value, e.population,
         'excess', e.rate, n.weight, r.weight
  FROM aligned_excess e
  LEFT JOIN (SELECT * FROM national_standard WHERE grid = '5y') n ON n.sex = e.sex AND n.age_band = e.age
  LEFT JOIN (SELECT * FROM reference_standard WHERE grid = '5y') r ON r.sex = e.sex AND r.age_band = e.age
) u
LEFT JOIN regions g ON g.region_code = u.region_code
