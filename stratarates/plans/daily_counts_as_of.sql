-- uses: valid_daily
SELECT unit_id, area, sex, age_group, day, num_cases, num_hosp, num_icu, num_deaths, published_at,
       CAST(versions AS INTEGER) AS versions
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY unit_id, area, sex, age_group, day ORDER BY published_at DESC) AS rn,
    count(*) OVER (PARTITION BY unit_id, area, sex, age_group, day) AS versions
  FROM (
    SELECT unit_id, area, sex, age_group, day, published_at,
           max(num_cases) AS num_cases, max(num_hosp) AS num_hosp,
           max(num_icu) AS num_icu, max(num_deaths) AS num_deaths
    FROM valid_daily
    WHERE published_at <= TIMESTAMP '2021-01-15 00:00:00'
    GROUP BY unit_id, area, sex, age_group, day, published_at
  )
)
WHERE rn = 1
