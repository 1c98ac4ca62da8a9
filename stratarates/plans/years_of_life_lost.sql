-- uses: deaths_at_risk, harmonized_panel
WITH bands AS (
  SELECT sex, age, sum(b) / nullif(sum(p), 0) AS m FROM deaths_at_risk WHERE b IS NOT NULL AND p IS NOT NULL GROUP BY ALL
), alive AS (
  SELECT *, exp(-5 * coalesce(sum(m) OVER (PARTITION BY sex ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS l FROM bands
), lived AS (
  SELECT *, CASE WHEN age = 90 THEN l / nullif(m, 0) WHEN m = 0 THEN 5 * l ELSE l * (1 - exp(-5 * m)) / m END AS y FROM alive
), remaining AS (
  SELECT sex, age, CASE WHEN count(y) OVER (PARTITION BY sex) = 19
                        THEN sum(y) OVER (PARTITION BY sex ORDER BY age DESC) / l END AS e
  FROM lived
)
SELECT h.region_code, h.measure, h.sex, sum(h.value) AS deaths,
       CASE WHEN count(e) = count(*) THEN sum(h.value * e) END AS years_lost,
       CASE WHEN count(e) = count(*) THEN sum(h.value * e) END * 100000 / sum(h.person_years) AS per_100k
FROM harmonized_panel h LEFT JOIN remaining r ON r.sex = h.sex AND r.age = h.age + 5
WHERE h.measure IN ('deaths', 'excess') AND h.rate IS NOT NULL
GROUP BY h.region_code, h.measure, h.sex
