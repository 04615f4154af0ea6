-- uses: staff, first_assignments
SELECT staff.* EXCLUDE (seq), proyecto, horas_trabajadas, rol
FROM staff JOIN first_assignments USING (email) WHERE horas_trabajadas BETWEEN 0 AND 250
