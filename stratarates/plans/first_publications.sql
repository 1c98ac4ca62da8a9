-- uses:
SELECT unit_id, min(published_at) AS first_published,
       min(area) FILTER (WHERE published_at = first_pub) AS area,
       count(*) AS rows_total
FROM (
  SELECT *, min(published_at) OVER (PARTITION BY unit_id) AS first_pub
  FROM daily_counts WHERE area IS NOT NULL
)
GROUP BY unit_id
