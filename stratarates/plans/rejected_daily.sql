-- uses:
SELECT * FROM (
  SELECT *,
    CASE
      WHEN area IS NULL THEN 'null_area'
      WHEN sex IS NULL OR sex NOT IN ('H', 'M', 'NC') THEN 'bad_sex'
      WHEN age_group IS NULL OR age_group NOT IN ('0-9', '10-19', '20-29', '30-39', '40-49', '50-59',
                                                 '60-69', '70-79', '80+', 'NC') THEN 'bad_age'
      WHEN coalesce(num_cases < 0, false) OR coalesce(num_hosp < 0, false)
        OR coalesce(num_icu < 0, false) OR coalesce(num_deaths < 0, false) THEN 'negative_count'
    END AS reason
  FROM daily_counts
) WHERE reason IS NOT NULL
