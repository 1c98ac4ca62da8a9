-- uses: history_deaths
SELECT region_code, iso_week, sex, age,
       CASE WHEN count(deaths) = count(*) THEN avg(deaths) END AS baseline,
       CAST(count(*) AS INTEGER) AS years
FROM history_deaths
GROUP BY 1, 2, 3, 4
