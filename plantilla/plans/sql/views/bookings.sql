-- Every assignment with an email and valid hours.
SELECT * FROM proyectos_empleados WHERE FILLED(email) AND horas_trabajadas BETWEEN 0 AND 250
