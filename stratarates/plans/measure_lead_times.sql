-- uses: standardized_rate
WITH grid AS (
  SELECT DISTINCT s.region_code, m.measure, l.lag
  FROM standardized_rate s, (VALUES ('hosp'), ('icu'), ('deaths'), ('excess')) m(measure), range(9) l(lag)
  WHERE s.measure = 'cases'
), pairs AS (
  SELECT x.region_code, y.measure, (y.week_start - x.week_start) // 7 AS lag, x.st_national AS x, y.st_national AS y
  FROM standardized_rate x JOIN standardized_rate y USING (region_code)
  WHERE x.measure = 'cases' AND y.measure <> 'cases' AND y.week_start - x.week_start BETWEEN 0 AND 56
), r AS (
  SELECT g.region_code, g.measure, CAST(g.lag AS INTEGER) AS lag, CAST(count(p.x) AS INTEGER) AS weeks,
         CASE WHEN count(p.x) >= 3 AND min(p.x) < max(p.x) AND min(p.y) < max(p.y) THEN corr(p.x, p.y) END AS r
  FROM grid g LEFT JOIN pairs p ON p.region_code = g.region_code AND p.measure = g.measure AND p.lag = g.lag GROUP BY ALL
)
SELECT region_code, measure, lag, weeks, r, coalesce(lag = min(CASE WHEN r >= top - 1e-9 THEN lag END) OVER (PARTITION BY region_code, measure), false) AS best
FROM (SELECT *, max(r) OVER (PARTITION BY region_code, measure) AS top FROM r)
