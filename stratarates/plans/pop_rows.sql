-- uses:
SELECT TRY_CAST(regexp_extract(area_label, '^\s*(\d+)', 1) AS INTEGER) AS area_no,
       CASE sex_label WHEN 'Hombres' THEN 'male' WHEN 'Mujeres' THEN 'female' END AS sex,
       TRY_CAST(regexp_extract(age_label, '^\s*(\d+)', 1) AS INTEGER) AS age,
       TRY_CAST(replace(total, '.', '') AS BIGINT) AS total
FROM population_raw
WHERE period = '1 de julio de 2020' AND sex_label IN ('Hombres', 'Mujeres') AND age_label <> 'Total'
