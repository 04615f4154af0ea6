SELECT nullif(COLUMNS(*), '') FROM (
    SELECT nombre, email, departamento, puesto, sueldo, antiguedad FROM empleados
    UNION ALL
    SELECT nombre, email, departamento, puesto, sueldo, antiguedad FROM empleados_cambios WHERE operacion = 'alta'
)
