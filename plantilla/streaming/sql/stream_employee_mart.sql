-- The same as the batch job.
-- uses: employee_mart
SELECT * FROM employee_mart
