-- uses: csv_lines, csv_records
WITH names AS (
    SELECT source_table, column_name, count(DISTINCT archivo_id) AS n_files
    FROM (SELECT source_table, archivo_id, unnest(fields) AS column_name FROM csv_lines WHERE position = 1)
    WHERE column_name IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT source_table, unnest(header) AS column_name, trim(unnest(fields), ' ') AS cell FROM csv_records
), counts AS (
    SELECT source_table, column_name, n_files, count(cell) AS n_values,
           count(*) FILTER (regexp_full_match(cell, '[+-]?\d{1,18}')) AS n_integers,
           count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)')) AS n_decimals
    FROM names LEFT JOIN cells USING (source_table, column_name) GROUP BY ALL
)
SELECT source_table, column_name,
       CASE n_values WHEN 0 THEN 'string' WHEN n_integers THEN 'bigint' WHEN n_decimals THEN 'double'
            ELSE 'string' END AS data_type,
       n_files, n_values, n_integers
FROM counts
