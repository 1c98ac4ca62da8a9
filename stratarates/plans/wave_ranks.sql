-- uses: waves
SELECT measure, wave, region_code, st_national, st_reference,
       CASE WHEN st_national IS NOT NULL THEN
         CAST(rank() OVER (PARTITION BY measure, wave ORDER BY st_national NULLS LAST) AS DOUBLE)
         + (count(*) OVER (PARTITION BY measure, wave, st_national) - 1) / 2.0 END AS rank,
       CASE WHEN max(st_national) OVER (PARTITION BY measure, wave) = 0 THEN NULL
            WHEN st_national < 0 THEN 0.0
            ELSE st_national / max(st_national) OVER (PARTITION BY measure, wave) * 17 END AS rel_rank
FROM (
  SELECT measure, wave, region_code, sum(st_national) AS st_national, sum(st_reference) AS st_reference
  FROM waves GROUP BY 1, 2, 3
)
