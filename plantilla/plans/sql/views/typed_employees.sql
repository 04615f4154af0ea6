-- Every export row with its two numbers as integers.
SELECT * REPLACE (AS_INTEGER(sueldo) AS sueldo, AS_INTEGER(antiguedad) AS antiguedad) FROM empleados
