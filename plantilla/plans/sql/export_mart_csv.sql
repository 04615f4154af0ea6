-- uses: employee_mart
SELECT nullif(nombre, '') AS nombre, email, nullif(COLUMNS(['departamento', 'puesto']), ''), sueldo, antiguedad,
       nullif(proyecto, '') AS proyecto, horas_trabajadas,
       nullif(COLUMNS(['rol', 'rendimiento', 'feedback_ultimo_mes', 'fecha_ultima_evaluacion',
                       'nivel_rendimiento']), ''),
       categoria_sueldo
FROM employee_mart
