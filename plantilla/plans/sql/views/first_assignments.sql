-- The first-loaded assignment of each email, valid or not.
SELECT * FROM proyectos_empleados WHERE FILLED(email)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1
