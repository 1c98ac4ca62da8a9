-- uses:
SELECT r.region_code, q.iso_year, q.iso_week, q.sex, q.is_total, q.age,
       CAST(CASE WHEN count(q.deaths) = count(*) THEN sum(q.deaths) END AS DOUBLE) AS deaths
FROM (
  SELECT substr(geo, 1, 3) AS nuts_code,
         CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN 'T' THEN 'total' END AS sex,
         age = 'TOTAL' AS is_total,
         CASE WHEN age = 'Y_LT5' THEN 0 WHEN age = 'Y_GE90' THEN 90
              ELSE TRY_CAST(regexp_extract(age, '^Y(\d+)-\d+$', 1) AS INTEGER) END AS age,
         TRY_CAST(split_part(time, 'W', 1) AS INTEGER) AS iso_year,
         TRY_CAST(split_part(time, 'W', 2) AS INTEGER) AS iso_week,
         deaths
  FROM deaths_history
  WHERE geo LIKE 'XR%' AND length(geo) = 8
) q
JOIN (SELECT nuts_code, region_code FROM regions WHERE region_code NOT IN ('XC', 'XM')) r USING (nuts_code)
WHERE (q.is_total OR q.age IS NOT NULL) AND q.sex IS NOT NULL AND q.iso_year BETWEEN 2016 AND 2019
GROUP BY 1, 2, 3, 4, 5, 6
