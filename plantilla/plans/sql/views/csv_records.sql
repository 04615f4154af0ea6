-- The data lines that have as many fields as their header.
-- uses: csv_lines
SELECT r.source_table, r.archivo_id, r.position, h.fields AS header, r.fields
FROM csv_lines r JOIN csv_lines h ON (h.source_table, h.archivo_id) = (r.source_table, r.archivo_id) AND h.position = 1
WHERE r.position > 1 AND len(r.fields) = len(h.fields)
