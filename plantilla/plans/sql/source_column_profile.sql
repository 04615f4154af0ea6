WITH cells AS (
    SELECT 'empleados' AS source_table, column_name, cell, seq
    FROM (FROM empleados RIGHT JOIN (SELECT 1 AS _) ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (nombre, email, departamento, puesto, sueldo, antiguedad))
    UNION ALL
    SELECT 'proyectos_empleados', column_name, cell, seq
    FROM (SELECT * REPLACE (horas_trabajadas::VARCHAR AS horas_trabajadas)
          FROM proyectos_empleados RIGHT JOIN (SELECT 1 AS _) ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (email, proyecto, horas_trabajadas, rol))
    UNION ALL
    SELECT 'evaluaciones', column_name, cell, seq
    FROM (FROM evaluaciones RIGHT JOIN (SELECT 1 AS _) ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (email, rendimiento, feedback_ultimo_mes, fecha_ultima_evaluacion))
), commonest AS (
    SELECT source_table, column_name, cell AS top_value, count(*) AS top_count FROM cells WHERE cell IS NOT NULL
    GROUP BY source_table, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY source_table, column_name ORDER BY top_count DESC, cell) = 1
)
SELECT source_table, column_name, count(seq) AS n_rows, count(seq) - count(cell) AS n_null,
       count(*) FILTER (trim(cell, ' ') = '') AS n_blank, count(DISTINCT cell) AS n_distinct,
       max(length(cell))::INTEGER AS max_length, top_value, top_count
FROM cells LEFT JOIN commonest USING (source_table, column_name)
GROUP BY source_table, column_name, top_value, top_count
