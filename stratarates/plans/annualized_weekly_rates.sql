-- uses: standardized_rate
SELECT region_code, measure, week_start,
       st_national * 365.25 / 7 * 100000 AS annual_national,
       st_reference * 365.25 / 7 * 100000 AS annual_reference
FROM standardized_rate
