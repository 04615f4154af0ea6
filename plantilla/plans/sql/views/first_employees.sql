-- The first-loaded export row of each email, raw.
SELECT * FROM empleados WHERE FILLED(email)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1
