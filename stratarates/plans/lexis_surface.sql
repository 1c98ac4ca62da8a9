-- uses: panel
SELECT week_start, sex, age + 5.0 AS age_mid, rate
FROM panel WHERE region_code = 'PV' AND measure = 'cases'
