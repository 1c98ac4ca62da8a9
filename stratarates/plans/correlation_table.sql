-- uses: measure_matrix
SELECT region_code, measure_1, measure_2,
       CASE WHEN measure_2 = 'excess' OR (nx = n AND ny = n) THEN sxy / nullif(sqrt(sxx * syy), 0) END AS r
FROM (
  SELECT m.region_code, p.measure_1, p.measure_2, count(*) AS n, count(p.x) AS nx, count(p.y) AS ny,
         regr_sxy(p.y, p.x) AS sxy, regr_sxx(p.y, p.x) AS sxx, regr_syy(p.y, p.x) AS syy
  FROM measure_matrix m
  CROSS JOIN LATERAL (VALUES
    ('cases', 'hosp', m.cases, m.hosp), ('cases', 'icu', m.cases, m.icu), ('cases', 'deaths', m.cases, m.deaths),
    ('cases', 'excess', m.cases, m.excess), ('hosp', 'icu', m.hosp, m.icu), ('hosp', 'deaths', m.hosp, m.deaths),
    ('hosp', 'excess', m.hosp, m.excess), ('icu', 'deaths', m.icu, m.deaths), ('icu', 'excess', m.icu, m.excess),
    ('deaths', 'excess', m.deaths, m.excess)) AS p(measure_1, measure_2, x, y)
  WHERE m.cases > 0
  GROUP BY 1, 2, 3
)
