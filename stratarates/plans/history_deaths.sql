-- uses: history_cells
SELECT region_code, iso_year, iso_week, sex, age, deaths * total / parts AS deaths
FROM (
  SELECT *,
    max(CASE WHEN is_total THEN deaths END) OVER w AS total,
    CASE WHEN count(*) FILTER (WHERE NOT is_total) OVER w = count(deaths) FILTER (WHERE NOT is_total) OVER w
         THEN nullif(sum(deaths) FILTER (WHERE NOT is_total) OVER w, 0) END AS parts
  FROM history_cells
  WINDOW w AS (PARTITION BY region_code, iso_year, iso_week, sex)
)
WHERE NOT is_total
