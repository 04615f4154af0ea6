-- Employees whose first-loaded row is valid.
-- uses: typed_employees, first_employees
SELECT * FROM typed_employees
WHERE seq IN (SELECT seq FROM first_employees) AND sueldo BETWEEN 15000 AND 120000 AND antiguedad BETWEEN 0 AND 30
