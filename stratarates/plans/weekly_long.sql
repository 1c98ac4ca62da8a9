-- uses: weekly_counts
SELECT area, iso_year, iso_week, week_start, sex, age_group, 'cases' AS measure, CAST(cases AS DOUBLE) AS value FROM weekly_counts WHERE area NOT IN ('XC', 'XM')
UNION ALL
SELECT area, iso_year, iso_week, week_start, sex, age_group, 'hosp', CAST(hosp AS DOUBLE) FROM weekly_counts WHERE area NOT IN ('XC', 'XM')
UNION ALL
SELECT area, iso_year, iso_week, week_start, sex, age_group, 'icu', CAST(icu AS DOUBLE) FROM weekly_counts WHERE area NOT IN ('XC', 'XM')
UNION ALL
SELECT area, iso_year, iso_week, week_start, sex, age_group, 'deaths', CAST(deaths AS DOUBLE) FROM weekly_counts WHERE area NOT IN ('XC', 'XM')
