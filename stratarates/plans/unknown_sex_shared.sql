-- uses: weekly_long
SELECT area, iso_year, iso_week, week_start, sex, age_group, measure,
       CASE WHEN nulls > 0 THEN NULL WHEN k = 0 THEN value ELSE value + value / k * u END AS value
FROM (
  SELECT *,
         sum(CASE WHEN sex <> 'NC' THEN value END) OVER w AS k,
         coalesce(sum(CASE WHEN sex = 'NC' THEN value END) OVER w, 0) AS u,
         count(*) OVER w - count(value) OVER w AS nulls
  FROM weekly_long
  WINDOW w AS (PARTITION BY area, iso_year, iso_week, week_start, age_group, measure)
)
WHERE sex <> 'NC'
