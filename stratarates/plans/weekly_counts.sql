-- uses: current_daily_counts
SELECT area, sex, age_group, CAST(isoyear(week_start) AS INTEGER) AS iso_year,
       CAST(week(week_start) AS INTEGER) AS iso_week, week_start,
       CAST(CASE WHEN count(num_cases) = count(*) THEN sum(num_cases) END AS BIGINT) AS cases,
       CAST(CASE WHEN count(num_hosp) = count(*) THEN sum(num_hosp) END AS BIGINT) AS hosp,
       CAST(CASE WHEN count(num_icu) = count(*) THEN sum(num_icu) END AS BIGINT) AS icu,
       CAST(CASE WHEN count(num_deaths) = count(*) THEN sum(num_deaths) END AS BIGINT) AS deaths
FROM (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start FROM current_daily_counts)
GROUP BY area, sex, age_group, week_start
