-- uses: rejected_daily
SELECT CAST(published_at AS DATE) AS published_day, reason, count(*) AS rows
FROM rejected_daily
GROUP BY 1, 2
