-- uses: typed_employees
SELECT * FROM typed_employees WHERE sueldo > 0
