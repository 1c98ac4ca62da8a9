-- uses: unknown_area_shared, crosswalk
SELECT x.region_code, s.iso_year, s.iso_week, s.week_start, s.sex, s.age, s.measure,
       CASE WHEN count(s.value) = count(*) THEN sum(s.value) END AS value
FROM unknown_area_shared s JOIN crosswalk x ON s.area = x.area_code
GROUP BY 1, 2, 3, 4, 5, 6, 7
