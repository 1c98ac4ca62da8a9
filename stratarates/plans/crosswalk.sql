-- uses: code_list_rows
SELECT DISTINCT ar.area_code, an.area_no, ar.region_code, nr.region_no
FROM (
  SELECT regexp_replace(regexp_replace(regexp_replace(codigo, '^XR-', ''), '(?i)\[\s*nota\s*\d*\s*\]', '', 'g'), '[^\p{L}\p{N}]', '', 'g') AS area_code,
         regexp_replace(regexp_replace(regexp_replace(region, '^XR-', ''), '(?i)\[\s*nota\s*\d*\s*\]', '', 'g'), '[^\p{L}\p{N}]', '', 'g') AS region_code
  FROM code_list_rows WHERE url LIKE '%area-region' AND table_no = 2
) ar
JOIN (
  SELECT regexp_replace(regexp_replace(regexp_replace(split_part(codigo, ' / ', 1), '^XR-', ''), '(?i)\[\s*nota\s*\d*\s*\]', '', 'g'), '[^\p{L}\p{N}]', '', 'g') AS area_code,
         TRY_CAST(trim(numero) AS INTEGER) AS area_no
  FROM code_list_rows WHERE url LIKE '%area-number' AND table_no = 1
) an USING (area_code)
JOIN (
  SELECT TRY_CAST(trim(carea) AS INTEGER) AS area_no, TRY_CAST(trim(codreg) AS INTEGER) AS region_no
  FROM code_list_rows WHERE url LIKE '%number-region' AND table_no = 1
) nr USING (area_no)
WHERE ar.area_code IS NOT NULL AND ar.area_code <> '' AND an.area_no IS NOT NULL
  AND ar.region_code IS NOT NULL AND ar.region_code <> '' AND nr.region_no IS NOT NULL
