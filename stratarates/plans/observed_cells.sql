-- uses: crosswalk
SELECT x.region_code, q.iso_year, q.iso_week, q.sex, q.is_total, q.age,
       CAST(CASE WHEN count(q.deaths) = count(*) THEN sum(q.deaths) END AS DOUBLE) AS deaths
FROM (
  SELECT TRY_CAST(regexp_extract(region_label, '^\s*(\d+)', 1) AS INTEGER) AS area_no,
         CASE sex_label WHEN 'Total' THEN 'total' WHEN 'Hombres' THEN 'male' WHEN 'Mujeres' THEN 'female' END AS sex,
         lbl = 'Todas las edades' AS is_total,
         CASE WHEN lbl = '90 y más años' THEN 90
              ELSE TRY_CAST(regexp_extract(lbl, '^De (\d+) a \d+ años$', 1) AS INTEGER) END AS age,
         TRY_CAST(split_part(period, 'SM', 1) AS INTEGER) AS iso_year,
         TRY_CAST(split_part(period, 'SM', 2) AS INTEGER) AS iso_week,
         TRY_CAST(replace(total, '.', '') AS BIGINT) AS deaths
  FROM (SELECT *, regexp_replace(age_label, '[\p{Z}\t\n\x0B\f\r\x{85}]+$', '') AS lbl
        FROM deaths_observed_raw WHERE data_type = 'Dato base')
) q
JOIN (SELECT DISTINCT area_no, region_code FROM crosswalk) x USING (area_no)
WHERE (q.is_total OR q.age IS NOT NULL) AND q.sex IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
