-- uses: key_lags
SELECT area, max(keys) AS keys,
       CAST(sum(lag * n) AS DOUBLE) / max(keys) AS mean_lag,
       CAST(min(CASE WHEN cum * 2 >= keys THEN lag END) AS INTEGER) AS median_lag,
       CAST(max(lag) AS INTEGER) AS max_lag,
       CAST(sum(CASE WHEN lag > 7 THEN n ELSE 0 END) AS DOUBLE) / max(keys) AS late_share
FROM (
  SELECT area, lag, n,
         sum(n) OVER (PARTITION BY area ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY area) AS keys
  FROM (SELECT area, lag, count(*) AS n FROM key_lags GROUP BY 1, 2)
)
GROUP BY area
