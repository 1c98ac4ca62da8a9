-- uses: valid_daily, crosswalk
WITH versions AS (
  SELECT unit_id, area, sex, age_group, day, published_at, max(num_cases) AS cases, max(num_hosp) AS hosp, max(num_icu) AS icu, max(num_deaths) AS deaths
  FROM valid_daily WHERE published_at < TIMESTAMP '2021-01-15' GROUP BY ALL
), keys AS (
  SELECT *, CAST(min(published_at) OVER k AS DATE) - day AS delay, DATE '2021-01-15' - day AS ago
  FROM versions
  WINDOW k AS (PARTITION BY unit_id, area, sex, age_group, day)
  QUALIFY published_at = max(published_at) OVER k
), long AS (
  SELECT area, day, delay, ago, measure, n FROM keys UNPIVOT INCLUDE NULLS (n FOR measure IN (cases, hosp, icu, deaths))
), complete AS (
  SELECT measure, days_ago, CAST(coalesce(sum(n) FILTER (delay < days_ago), 0) AS DOUBLE) / nullif(sum(n), 0) AS completeness
  FROM long, range(1, 60) d(days_ago) WHERE ago >= 60 GROUP BY ALL
)
SELECT l.region_code, l.day, l.measure, CAST(l.ago AS INTEGER) AS days_ago, CAST(l.reported AS BIGINT) AS reported, c.completeness,
       l.reported / nullif(c.completeness, 0) AS expected
FROM (
  SELECT x.region_code, day, measure, ago, sum(n) AS reported
  FROM long LEFT JOIN crosswalk x ON x.area_code = area WHERE ago BETWEEN 1 AND 59 GROUP BY ALL
) l
LEFT JOIN complete c ON c.measure = l.measure AND c.days_ago = l.ago
