SELECT DISTINCT proyecto, rol FROM proyectos_empleados
