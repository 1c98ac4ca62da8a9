-- uses: case_fatality_by_stratum, fatality_stand
SELECT c.region_code, c.sex,
       CASE WHEN count(c.cfr) = count(*) THEN sum(c.cfr * 10) END AS scfr,
       CASE WHEN count(c.cfr) = count(*) THEN sum(c.cfr * CASE WHEN c.age = 80 THEN 20 ELSE 10 END) END AS scfr_open,
       CASE WHEN count(c.cfr * s.stand) = count(*) THEN sum(c.cfr * s.stand) END AS std_cfr,
       sum(c.cum_deaths) / nullif(sum(c.cum_cases), 0) AS crude
FROM case_fatality_by_stratum c LEFT JOIN fatality_stand s USING (region_code, age)
WHERE c.sex IN ('male', 'female')
GROUP BY 1, 2
