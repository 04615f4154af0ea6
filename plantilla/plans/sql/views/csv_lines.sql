-- Every line of both kinds of CSV upload, split into its values. The header is at position 1.
WITH files AS (
    SELECT 'empleados_csv' AS source_table, * FROM empleados_csv
    UNION ALL SELECT 'proyectos_csv', * FROM proyectos_csv
), split AS (
    SELECT source_table, archivo_id,
           regexp_split_to_array(regexp_replace(contenido, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM files
), lines AS (
    SELECT source_table, archivo_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
)
SELECT source_table, archivo_id, position,
       [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM lines WHERE line <> '' OR position = 1
