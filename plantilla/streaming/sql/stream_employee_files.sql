-- uses: landed_employees
SELECT * FROM (
    SELECT * EXCLUDE (position) REPLACE (AS_INTEGER(sueldo) AS sueldo, AS_INTEGER(antiguedad) AS antiguedad)
    FROM landed_employees
) WHERE FILLED(email) AND sueldo BETWEEN 15000 AND 120000 AND antiguedad BETWEEN 0 AND 30
