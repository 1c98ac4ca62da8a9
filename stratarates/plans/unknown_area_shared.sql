-- uses: unknown_age_shared
SELECT area, iso_year, iso_week, week_start, sex, age, measure,
       CASE WHEN nulls > 0 THEN NULL WHEN k = 0 THEN value ELSE value + value / k * u END AS value
FROM (
  SELECT *,
         sum(CASE WHEN area <> 'NC' THEN value END) OVER w AS k,
         coalesce(sum(CASE WHEN area = 'NC' THEN value END) OVER w, 0) AS u,
         count(*) OVER w - count(value) OVER w AS nulls
  FROM unknown_age_shared
  WINDOW w AS (PARTITION BY iso_year, iso_week, week_start, sex, age, measure)
)
WHERE area <> 'NC'
