WITH ends AS (
    SELECT coalesce(max(seq), 0) AS last_seq,
           coalesce(arg_min(email, seq) FILTER (FILLED(email)), 'empleado0001@corp.example') AS first_email
    FROM empleados
)
SELECT * FROM empleados
UNION ALL SELECT last_seq + 1, 'Duplicado Test', first_email, 'IT', 'Desarrollador', '35000', '2' FROM ends
UNION ALL SELECT last_seq + 2, NULL, 'incompleto@corp.example', 'Ventas', NULL, '0', '0' FROM ends
