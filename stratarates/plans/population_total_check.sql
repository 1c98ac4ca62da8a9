-- uses:
SELECT area_no, sex_label, period,
       CAST(max(CASE WHEN is_total THEN total END) AS BIGINT) AS reported,
       CAST(CASE WHEN count(*) FILTER (WHERE NOT is_total) = count(total) FILTER (WHERE NOT is_total)
                 THEN sum(total) FILTER (WHERE NOT is_total) END AS BIGINT) AS summed,
       CAST(max(CASE WHEN is_total THEN total END)
            - CASE WHEN count(*) FILTER (WHERE NOT is_total) = count(total) FILTER (WHERE NOT is_total)
                   THEN sum(total) FILTER (WHERE NOT is_total) END AS BIGINT) AS difference
FROM (
  SELECT TRY_CAST(regexp_extract(area_label, '^\s*(\d+)', 1) AS INTEGER) AS area_no, sex_label, period,
         age_label = 'Total' AS is_total, TRY_CAST(replace(total, '.', '') AS BIGINT) AS total
  FROM population_raw
)
GROUP BY 1, 2, 3
HAVING bool_or(is_total)
