SELECT * FROM empleados ORDER BY seq LIMIT 10
