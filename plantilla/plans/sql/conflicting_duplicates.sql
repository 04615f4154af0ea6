SELECT email, count(*) AS n_rows, count(DISTINCT [nombre, departamento, puesto, sueldo, antiguedad]) AS n_versions,
       min(seq) AS kept_seq,
       [name FOR name IN [
           CASE WHEN count(DISTINCT [nombre]) > 1 THEN 'nombre' END,
           CASE WHEN count(DISTINCT [departamento]) > 1 THEN 'departamento' END,
           CASE WHEN count(DISTINCT [puesto]) > 1 THEN 'puesto' END,
           CASE WHEN count(DISTINCT [sueldo]) > 1 THEN 'sueldo' END,
           CASE WHEN count(DISTINCT [antiguedad]) > 1 THEN 'antiguedad' END
       ] IF name IS NOT NULL] AS differing_columns
FROM empleados WHERE FILLED(email) GROUP BY email HAVING n_versions > 1
