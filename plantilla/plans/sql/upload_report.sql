-- uses: csv_lines, csv_records, landed_arrays, landed_reviews
WITH files AS (
    SELECT 'empleados_csv' AS source_table, * FROM empleados_csv
    UNION ALL SELECT 'proyectos_csv', * FROM proyectos_csv
    UNION ALL SELECT 'evaluaciones_json', * FROM evaluaciones_json
), lines AS (
    SELECT source_table, archivo_id FROM csv_lines WHERE position > 1
    UNION ALL SELECT 'evaluaciones_json', archivo_id FROM landed_reviews
    UNION ALL SELECT 'evaluaciones_json', archivo_id FROM evaluaciones_json ANTI JOIN landed_arrays USING (archivo_id)
), records AS (
    SELECT source_table, archivo_id FROM csv_records
    UNION ALL SELECT 'evaluaciones_json', archivo_id FROM landed_reviews
)
SELECT source_table, archivo_id, ruta, coalesce(r.n, 0) AS n_records,
       coalesce(l.n, 0) - coalesce(r.n, 0) AS n_malformed,
       nullif(min(archivo_id) OVER (PARTITION BY source_table, contenido), archivo_id) AS copy_of
FROM files
LEFT JOIN (SELECT *, count(*) AS n FROM lines GROUP BY ALL) l USING (source_table, archivo_id)
LEFT JOIN (SELECT *, count(*) AS n FROM records GROUP BY ALL) r USING (source_table, archivo_id)
