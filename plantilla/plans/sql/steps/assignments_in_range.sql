SELECT * FROM proyectos_empleados WHERE horas_trabajadas BETWEEN 0 AND 250
