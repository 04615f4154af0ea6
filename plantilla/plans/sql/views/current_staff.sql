-- The valid employees once every change is applied.
-- uses: upsert_employee_changes
SELECT * FROM (
    SELECT nombre, email, departamento, puesto, AS_INTEGER(sueldo) AS sueldo, AS_INTEGER(antiguedad) AS antiguedad
    FROM upsert_employee_changes
) WHERE sueldo BETWEEN 15000 AND 120000 AND antiguedad BETWEEN 0 AND 30
