-- uses: unknown_sex_shared
SELECT area, iso_year, iso_week, week_start, sex,
       TRY_CAST(regexp_extract(age_group, '^\s*(\d+)', 1) AS INTEGER) AS age, measure,
       CASE WHEN nulls > 0 THEN NULL WHEN k = 0 THEN value ELSE value + value / k * u END AS value
FROM (
  SELECT *,
         sum(CASE WHEN age_group <> 'NC' THEN value END) OVER w AS k,
         coalesce(sum(CASE WHEN age_group = 'NC' THEN value END) OVER w, 0) AS u,
         count(*) OVER w - count(value) OVER w AS nulls
  FROM unknown_sex_shared
  WINDOW w AS (PARTITION BY area, iso_year, iso_week, week_start, sex, measure)
)
WHERE age_group <> 'NC'
