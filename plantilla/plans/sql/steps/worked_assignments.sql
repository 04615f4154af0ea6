SELECT * FROM proyectos_empleados WHERE horas_trabajadas > 0
