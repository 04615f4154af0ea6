-- Every source row with the first check that it fails, if any.
-- uses: typed_employees
WITH source_rows AS (
    SELECT 'empleados' AS source_table, seq, email, sueldo IS NULL OR antiguedad IS NULL AS unreadable,
           sueldo BETWEEN 15000 AND 120000 AND antiguedad BETWEEN 0 AND 30 AS in_range
    FROM typed_employees
    UNION ALL
    SELECT 'proyectos_empleados', seq, email, horas_trabajadas IS NULL, horas_trabajadas BETWEEN 0 AND 250
    FROM proyectos_empleados
    UNION ALL
    SELECT 'evaluaciones', seq, email, false, true FROM evaluaciones
)
SELECT source_table, seq, email, coalesce(in_range, false) AS is_valid,
       seq = min(seq) OVER (PARTITION BY source_table, email) AS is_first,
       CASE WHEN NOT FILLED(email) THEN 'blank_email' WHEN NOT is_first THEN 'duplicate'
            WHEN unreadable THEN 'bad_number' WHEN NOT in_range THEN 'out_of_range' END AS fault
FROM source_rows
