-- uses:
SELECT page_id, url, CAST(table_no AS INTEGER) AS table_no, CAST(row_no AS INTEGER) AS row_no,
       CAST(col_no AS INTEGER) AS col_no,
       lower(regexp_extract(cell, '(?i)^<(t[hd])', 1)) = 'th' AS is_header,
       regexp_replace(
         replace(replace(replace(replace(replace(
           regexp_replace(cell, '(?s)<[^>]*>', '', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&nbsp;', chr(160)), '&amp;', '&'),
         '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS text
FROM (
  SELECT page_id, url, table_no, row_no,
         unnest(regexp_extract_all(row_html, '(?is)(<t[hd]\b[^>]*>.*?</t[hd]\s*>)', 1)) AS cell,
         generate_subscripts(regexp_extract_all(row_html, '(?is)(<t[hd]\b[^>]*>.*?</t[hd]\s*>)', 1), 1) AS col_no
  FROM (
    SELECT page_id, url, table_no,
           unnest(regexp_extract_all(table_html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)) AS row_html,
           generate_subscripts(regexp_extract_all(table_html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1), 1) AS row_no
    FROM (
      SELECT page_id, url,
             unnest(regexp_extract_all(html, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1)) AS table_html,
             generate_subscripts(regexp_extract_all(html, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1), 1) AS table_no
      FROM code_pages
    )
  )
)
