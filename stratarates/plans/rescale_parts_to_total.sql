-- uses: observed_cells, history_cells
SELECT source, region_code, iso_year, iso_week, sex,
       CAST(max(CASE WHEN is_total THEN deaths END) AS DOUBLE) AS reported,
       CAST(CASE WHEN count(*) FILTER (WHERE NOT is_total) = count(deaths) FILTER (WHERE NOT is_total)
                 THEN sum(deaths) FILTER (WHERE NOT is_total) END AS DOUBLE) AS parts,
       max(CASE WHEN is_total THEN deaths END)
         / nullif(CASE WHEN count(*) FILTER (WHERE NOT is_total) = count(deaths) FILTER (WHERE NOT is_total)
                       THEN sum(deaths) FILTER (WHERE NOT is_total) END, 0) AS factor
FROM (
  SELECT 'observed' AS source, * FROM observed_cells WHERE iso_year >= 2020
  UNION ALL
  SELECT 'history' AS source, * FROM history_cells
)
GROUP BY 1, 2, 3, 4, 5
