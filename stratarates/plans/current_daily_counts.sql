-- uses: key_versions
SELECT unit_id, area, sex, age_group, day, num_cases, num_hosp, num_icu, num_deaths, published_at, versions
FROM key_versions
