-- uses: staff
SELECT nombre, email, departamento, puesto FROM staff
