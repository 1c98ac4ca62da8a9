-- uses: excess_deaths
SELECT region_code, iso_year, iso_week, week_start, deaths, baseline,
       deaths - baseline AS excess,
       100.0 * ((deaths - baseline) / nullif(baseline, 0)) AS p_score,
       sum(deaths - baseline) OVER (PARTITION BY region_code ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_excess,
       100.0 * (sum(deaths - baseline) OVER (PARTITION BY region_code ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / nullif(sum(CASE WHEN deaths - baseline IS NOT NULL THEN baseline END) OVER (PARTITION BY region_code ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) AS cum_p_score
FROM (
    SELECT region_code, iso_year, iso_week, week_start,
           CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS DOUBLE) END AS deaths,
           CASE WHEN count(baseline) = count(*) THEN CAST(sum(baseline) AS DOUBLE) END AS baseline
    FROM excess_deaths
    GROUP BY region_code, iso_year, iso_week, week_start
) weekly
