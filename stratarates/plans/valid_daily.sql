-- uses:
SELECT *
FROM daily_counts
WHERE area IS NOT NULL
  AND sex IN ('H', 'M', 'NC')
  AND age_group IN ('0-9', '10-19', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80+', 'NC')
  AND NOT (coalesce(num_cases < 0, false) OR coalesce(num_hosp < 0, false)
           OR coalesce(num_icu < 0, false) OR coalesce(num_deaths < 0, false))
