-- uses: staff
SELECT *, SALARY_BAND(sueldo) AS categoria_sueldo FROM staff
