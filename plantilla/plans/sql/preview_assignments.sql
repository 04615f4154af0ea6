SELECT * FROM proyectos_empleados ORDER BY seq LIMIT 10
