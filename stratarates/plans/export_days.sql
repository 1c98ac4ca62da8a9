-- uses:
SELECT area, sex, age_group, day, num_cases, num_hosp, num_icu, num_deaths
FROM daily_export
WHERE area IS NOT NULL
  AND sex IN ('H', 'M', 'NC')
  AND age_group IN ('0-9', '10-19', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80+', 'NC')
  AND coalesce(least(num_cases, num_hosp, num_icu, num_deaths), 0) >= 0
