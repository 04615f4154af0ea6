-- uses: typed_employees
SELECT * FROM typed_employees WHERE sueldo BETWEEN 15000 AND 120000 AND antiguedad BETWEEN 0 AND 30
