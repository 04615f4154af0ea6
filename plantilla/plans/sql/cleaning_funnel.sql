-- uses: judged_rows, employee_mart
SELECT source_table, count(seq) AS n_raw, count(seq) FILTER (is_first) AS n_deduplicated,
       count(seq) FILTER (is_first AND FILLED(email)) AS n_keyed, count(seq) FILTER (fault IS NULL) AS n_in_range,
       (SELECT count(*) FROM employee_mart) AS n_joined
FROM (VALUES ('empleados'), ('proyectos_empleados'), ('evaluaciones')) sources(source_table)
LEFT JOIN judged_rows USING (source_table)
GROUP BY source_table
