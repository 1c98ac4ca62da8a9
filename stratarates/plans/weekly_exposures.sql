-- uses: crosswalk
WITH known AS (
  SELECT TRY_CAST(regexp_extract(area_label, '^\s*(\d+)', 1) AS INTEGER) AS area_no,
         CASE sex_label WHEN 'Hombres' THEN 'male' ELSE 'female' END AS sex,
         TRY_CAST(regexp_extract(age_label, '^\s*(\d+)', 1) AS INTEGER) AS age,
         CASE period WHEN '1 de enero de 2020' THEN DATE '2020-01-01' WHEN '1 de julio de 2020' THEN DATE '2020-07-01'
                     ELSE DATE '2021-01-01' END AS dated,
         TRY_CAST(replace(total, '.', '') AS BIGINT) AS total
  FROM population_raw
  WHERE sex_label IN ('Hombres', 'Mujeres') AND age_label <> 'Total'
    AND period IN ('1 de enero de 2020', '1 de julio de 2020', '1 de enero de 2021')
), weeks AS (
  SELECT CAST(w AS DATE) AS week_start, CAST(w AS DATE) + 3 AS thursday
  FROM generate_series(TIMESTAMP '2019-12-30', TIMESTAMP '2021-06-28', INTERVAL 7 DAY) s(w)
), sides AS (
  SELECT k.area_no, k.sex, k.age, w.week_start, w.thursday,
         max(k.dated) FILTER (k.dated <= w.thursday AND k.total IS NOT NULL) AS d0,
         arg_max(k.total, k.dated) FILTER (k.dated <= w.thursday AND k.total IS NOT NULL) AS v0,
         min(k.dated) FILTER (k.dated > w.thursday AND k.total IS NOT NULL) AS d1,
         arg_min(k.total, k.dated) FILTER (k.dated > w.thursday AND k.total IS NOT NULL) AS v1
  FROM known k CROSS JOIN weeks w
  GROUP BY ALL
), days AS (
  SELECT *, CASE WHEN d0 IS NULL THEN v1 WHEN d1 IS NULL THEN v0
                 ELSE v0 + (v1 - v0) * CAST(thursday - d0 AS DOUBLE) / (d1 - d0) END AS people
  FROM sides
), banded AS (
  SELECT area_no, sex, week_start, '10y' AS grid, least(age - age % 10, 80) AS age_band, people FROM days
  UNION ALL
  SELECT area_no, sex, week_start, '5y', least(age - age % 5, 90), people FROM days
)
SELECT region_code, week_start, sex, grid, age_band,
       CASE WHEN count(people) = count(*) THEN sum(people) END AS population,
       CASE WHEN count(people) = count(*) THEN sum(people) END * 7 / 365.25 AS person_years
FROM banded JOIN (SELECT DISTINCT area_no, region_code FROM crosswalk) USING (area_no)
WHERE region_code NOT IN ('XC', 'XM')
GROUP BY ALL
