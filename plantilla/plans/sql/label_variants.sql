WITH labels(source_table, column_name, variant) AS (
    SELECT 'empleados', 'departamento', departamento FROM empleados
    UNION ALL SELECT 'empleados', 'puesto', puesto FROM empleados
    UNION ALL SELECT 'proyectos_empleados', 'proyecto', proyecto FROM proyectos_empleados
    UNION ALL SELECT 'proyectos_empleados', 'rol', rol FROM proyectos_empleados
    UNION ALL SELECT 'evaluaciones', 'rendimiento', rendimiento FROM evaluaciones
)
SELECT *, first(variant) OVER spellings AS usual, first(n_rows) OVER spellings AS n_usual
FROM (SELECT *, count(*) AS n_rows FROM labels WHERE FILLED(variant) GROUP BY ALL)
WINDOW spellings AS (PARTITION BY source_table, column_name, lower(trim(variant, ' ')) ORDER BY n_rows DESC, variant)
QUALIFY variant <> usual
