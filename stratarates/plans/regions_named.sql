-- uses:
SELECT region_code, regexp_replace(region_name, '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS region_name FROM regions
