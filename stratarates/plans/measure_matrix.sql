-- uses: standardized_rate
SELECT region_code, week_start, cases, hosp, icu, deaths, excess,
       CASE WHEN cases > 0 THEN log10(cases) END AS log_cases,
       CASE WHEN hosp > 0 THEN log10(hosp) END AS log_hosp,
       CASE WHEN icu > 0 THEN log10(icu) END AS log_icu,
       CASE WHEN deaths > 0 THEN log10(deaths) END AS log_deaths,
       CASE WHEN excess > 0 THEN log10(excess) END AS log_excess
FROM (
  SELECT region_code, week_start,
         max(CASE WHEN measure = 'cases' THEN st_national * 100000 END) AS cases,
         max(CASE WHEN measure = 'hosp' THEN st_national * 100000 END) AS hosp,
         max(CASE WHEN measure = 'icu' THEN st_national * 100000 END) AS icu,
         max(CASE WHEN measure = 'deaths' THEN st_national * 100000 END) AS deaths,
         max(CASE WHEN measure = 'excess' THEN st_national * 100000 END) AS excess
  FROM standardized_rate GROUP BY 1, 2
)
