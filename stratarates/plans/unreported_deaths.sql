-- uses: harmonized_panel
SELECT region_code,
       CASE WHEN week_start >= DATE '2020-01-01' AND week_start < DATE '2020-06-20' THEN 'W1'
            WHEN week_start >= DATE '2020-06-20' AND week_start < DATE '2020-11-30' THEN 'W2'
            WHEN week_start >= DATE '2020-11-30' AND week_start < DATE '2021-03-01' THEN 'W3'
            WHEN week_start >= DATE '2021-03-01' AND week_start < DATE '2021-06-09' THEN 'W4' END AS wave,
       sex, age, CAST(count(*) AS INTEGER) AS weeks, sum(d.value) AS reported, sum(e.value) AS excess,
       sum(e.value) - sum(d.value) AS unreported,
       CASE WHEN sum(e.value) > 0 THEN sum(d.value) / sum(e.value) END AS reported_share
FROM (SELECT * FROM harmonized_panel WHERE measure = 'deaths' AND value IS NOT NULL) d
JOIN (SELECT * FROM harmonized_panel WHERE measure = 'excess' AND value IS NOT NULL) e USING (region_code, week_start, sex, age)
GROUP BY region_code, wave, sex, age
