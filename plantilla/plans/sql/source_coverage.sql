-- uses: judged_rows
SELECT email, count(*) FILTER (source_table = 'empleados') AS n_empleados,
       count(*) FILTER (source_table = 'proyectos_empleados') AS n_proyectos,
       count(*) FILTER (source_table = 'evaluaciones') AS n_evaluaciones
FROM judged_rows WHERE FILLED(email) GROUP BY email HAVING count(DISTINCT source_table) < 3
