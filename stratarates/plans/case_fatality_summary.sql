-- uses: fatality_per_sex
SELECT region_code, sex, scfr, scfr_open, std_cfr, crude FROM fatality_per_sex
UNION ALL
SELECT region_code, 'ratio',
       max(CASE WHEN sex = 'male' THEN scfr END) / nullif(max(CASE WHEN sex = 'female' THEN scfr END), 0),
       max(CASE WHEN sex = 'male' THEN scfr_open END) / nullif(max(CASE WHEN sex = 'female' THEN scfr_open END), 0),
       max(CASE WHEN sex = 'male' THEN std_cfr END) / nullif(max(CASE WHEN sex = 'female' THEN std_cfr END), 0),
       max(CASE WHEN sex = 'male' THEN crude END) / nullif(max(CASE WHEN sex = 'female' THEN crude END), 0)
FROM fatality_per_sex GROUP BY region_code
