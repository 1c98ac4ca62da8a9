-- uses: deaths_at_risk
WITH bands AS (
  SELECT region_code, sex, age, sum(d) / nullif(sum(p) FILTER (d IS NOT NULL), 0) AS md, sum(b) / nullif(sum(p) FILTER (d IS NOT NULL), 0) AS mb
  FROM deaths_at_risk GROUP BY ALL
), alive AS (
  SELECT *, exp(-5 * coalesce(sum(md) OVER w, 0)) AS ld, exp(-5 * coalesce(sum(mb) OVER w, 0)) AS lb
  FROM bands WINDOW w AS (PARTITION BY region_code, sex ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), lived AS (
  SELECT *, CASE WHEN age = 90 THEN ld / nullif(md, 0) WHEN md = 0 THEN 5 * ld ELSE ld * (1 - exp(-5 * md)) / md END AS yd,
         CASE WHEN age = 90 THEN lb / nullif(mb, 0) WHEN mb = 0 THEN 5 * lb ELSE lb * (1 - exp(-5 * mb)) / mb END AS yb
  FROM alive
)
SELECT region_code, sex, CASE WHEN count(yd) = 19 THEN sum(yd) END AS e0_observed, CASE WHEN count(yb) = 19 THEN sum(yb) END AS e0_baseline,
       CASE WHEN count(yb) = 19 THEN sum(yb) END - CASE WHEN count(yd) = 19 THEN sum(yd) END AS loss
FROM lived GROUP BY region_code, sex
