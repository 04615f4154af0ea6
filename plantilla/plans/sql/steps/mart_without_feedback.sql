-- uses: employee_mart
SELECT * EXCLUDE (feedback_ultimo_mes) FROM employee_mart
