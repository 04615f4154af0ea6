-- uses: judged_rows, employee_mart
SELECT source_table, seq, email, coalesce(fault, 'unmatched') AS reason FROM judged_rows
WHERE fault IS NOT NULL OR email NOT IN (SELECT email FROM employee_mart)
