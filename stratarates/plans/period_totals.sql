-- uses: waves
SELECT measure, region_code, wave,
       CASE WHEN count(st_national) = count(*) THEN sum(st_national) END AS st_national,
       CASE WHEN count(st_reference) = count(*) THEN sum(st_reference) END AS st_reference,
       CAST(count(*) AS INTEGER) AS weeks
FROM waves GROUP BY 1, 2, 3
