-- uses: key_versions
SELECT area, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       count(*) FILTER (WHERE versions > 1) AS revised_keys,
       CAST(sum(first_num_cases) AS BIGINT) AS first_cases,
       CAST(sum(num_cases) AS BIGINT) AS current_cases,
       CAST(sum(num_cases) - sum(first_num_cases) AS BIGINT) AS net_change
FROM key_versions
GROUP BY 1, 2, 3
