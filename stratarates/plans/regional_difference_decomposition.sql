-- uses: harmonized_panel
WITH own AS (
  SELECT region_code, measure, sex, age, sum(value) AS v, sum(person_years) AS p
  FROM harmonized_panel WHERE measure <> 'excess' AND rate IS NOT NULL GROUP BY ALL
), nation AS (
  SELECT measure, sex, age, sum(v) / sum(p) AS r_all, sum(p) / sum(sum(p)) OVER (PARTITION BY measure) AS c_all FROM own GROUP BY measure, sex, age
), grid AS (
  SELECT g.region_code, n.*, coalesce(o.v / o.p, n.r_all) AS r, coalesce(o.p / g.p, 0) AS c
  FROM (SELECT region_code, measure, sum(p) AS p FROM own GROUP BY ALL) g
  JOIN nation n USING (measure)
  LEFT JOIN own o USING (region_code, measure, sex, age)
)
SELECT region_code, measure, sum(r * c) AS crude, sum(r_all * c_all) AS "national", sum(r * c) - sum(r_all * c_all) AS difference,
       sum((c - c_all) * (r + r_all) / 2) AS structure_effect, sum((r - r_all) * (c + c_all) / 2) AS rate_effect
FROM grid GROUP BY region_code, measure
