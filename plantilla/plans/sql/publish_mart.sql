-- A partition folder cannot tell an empty department from a missing one.
-- uses: employee_mart
SELECT * REPLACE (nullif(departamento, '') AS departamento) FROM employee_mart
