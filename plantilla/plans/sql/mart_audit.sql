-- uses: publish_mart
WITH failures AS (
    SELECT count(*) AS n_rows, count(*) - count(DISTINCT email) AS repeated_email,
           count(*) FILTER (NOT FILLED(email)) AS blank_email,
           count(*) FILTER (NOT (sueldo BETWEEN 15000 AND 120000 AND antiguedad BETWEEN 0 AND 30
                                 AND horas_trabajadas BETWEEN 0 AND 250)) AS number_out_of_range,
           count(*) FILTER (categoria_sueldo IS DISTINCT FROM SALARY_BAND(sueldo)) AS wrong_salary_band,
           count(*) FILTER (NOT FILLED(nombre)) AS missing_name,
           count(*) FILTER (NOT FILLED(departamento)) AS missing_department,
           count(*) FILTER (NOT FILLED(puesto)) AS missing_title,
           count(*) FILTER (NOT FILLED(proyecto)) AS missing_project,
           count(*) FILTER (NOT RATED(nivel_rendimiento)) AS unknown_rating,
           count(*) FILTER (AS_DAY(fecha_ultima_evaluacion) IS NULL) AS unreadable_review_date
    FROM publish_mart
)
SELECT check_name,
       CASE WHEN check_name IN ('repeated_email', 'blank_email', 'number_out_of_range', 'wrong_salary_band')
            THEN 'error' ELSE 'warning' END AS severity,
       n_failed, n_rows
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_failed)
