-- uses: standardized_rate
WITH weeks AS (
  SELECT region_code, week_start, st_national AS v, avg(st_national) OVER w AS mean, sum(st_national) OVER w AS whole, max(week_start) OVER w AS final
  FROM standardized_rate WHERE measure = 'cases' WINDOW w AS (PARTITION BY region_code)
), runs AS (
  SELECT *, week_start - CAST(7 * row_number() OVER (PARTITION BY region_code ORDER BY week_start) AS INTEGER) AS run
  FROM weeks WHERE v > mean * (1 + 1e-9)
)
SELECT region_code, CAST(row_number() OVER (PARTITION BY region_code ORDER BY min(week_start)) AS INTEGER) AS wave,
       min(week_start) AS start_week, max(week_start) AS end_week, CAST(count(*) AS INTEGER) AS weeks,
       first(week_start ORDER BY v DESC, week_start) AS peak_week, max(v) AS peak, sum(v) AS total,
       sum(v) / max(whole) AS share, max(week_start) = max(final) AS ongoing
FROM runs GROUP BY region_code, run
