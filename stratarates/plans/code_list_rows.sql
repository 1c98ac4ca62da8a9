-- uses: html_cells
SELECT d.page_id, d.url, d.table_no, d.row_no,
       max(CASE WHEN h.col = 'Código' THEN d.text END) AS codigo,
       max(CASE WHEN h.col = 'Región' THEN d.text END) AS region,
       max(CASE WHEN h.col = 'Número' THEN d.text END) AS numero,
       max(CASE WHEN h.col = 'CODREG' THEN d.text END) AS codreg,
       max(CASE WHEN h.col = 'CAREA' THEN d.text END) AS carea
FROM (
  SELECT c.* FROM html_cells c
  WHERE c.page_id IN (
    SELECT arg_max(p.page_id, p.fetched_at)
    FROM code_pages p WHERE p.page_id IN (SELECT page_id FROM html_cells)
    GROUP BY p.url)
) d
JOIN (
  SELECT page_id, table_no, col_no, arg_min(text, row_no) AS col
  FROM html_cells WHERE is_header GROUP BY 1, 2, 3
) h USING (page_id, table_no, col_no)
ANTI JOIN (SELECT DISTINCT page_id, table_no, row_no FROM html_cells WHERE is_header) hr
  USING (page_id, table_no, row_no)
WHERE NOT d.is_header
GROUP BY 1, 2, 3, 4
