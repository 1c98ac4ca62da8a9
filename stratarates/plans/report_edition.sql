-- uses: standardized_rate, regions_named
WITH series AS (
  SELECT measure, region_code, st_national,
         CASE WHEN week_start >= DATE '2020-12-07' THEN 'W2b' WHEN week_start >= DATE '2020-07-01' THEN 'W2'
              WHEN week_start >= DATE '2020-01-01' THEN 'W1' ELSE 'before' END AS period
  FROM standardized_rate WHERE week_start <= DATE '2021-03-31'
), sums AS (
  SELECT measure, region_code, replace(period, 'W2b', 'W3') AS period, count(*) AS weeks, sum(st_national) AS total FROM series GROUP BY ALL
  UNION ALL
  SELECT measure, region_code, 'all', count(*), sum(st_national) FROM series GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY measure, period ORDER BY total)
            + (count(*) OVER (PARTITION BY measure, period, total) - 1) / 2.0 AS rank
  FROM sums
)
SELECT r.measure, r.region_code, n.region_name, r.period, CAST(r.weeks AS INTEGER) AS weeks, r.total,
       r.total * 1000 * 365.25 / (7 * r.weeks) AS annual, CAST(r.rank AS DOUBLE) AS rank, CAST(r.rank - b.rank AS DOUBLE) AS rank_change
FROM ranked r
LEFT JOIN ranked b ON b.measure = r.measure AND b.region_code = r.region_code
  AND (r.period, b.period) IN (('W2', 'W1'), ('W3', 'W2'))
LEFT JOIN regions_named n ON n.region_code = r.region_code
