SELECT DISTINCT email, proyecto, horas_trabajadas, rol FROM proyectos_empleados
