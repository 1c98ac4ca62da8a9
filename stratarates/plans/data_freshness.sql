-- uses: current_daily_counts
SELECT area, max(day) AS last_day, max(published_at) AS last_published,
       count(DISTINCT unit_id) AS units, count(*) AS rows_current,
       (SELECT max(day) FROM daily_counts) - max(day) > 14 AS stale
FROM current_daily_counts
GROUP BY area
