-- The first-loaded review of each email.
SELECT * FROM evaluaciones WHERE FILLED(email)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1
