-- uses: staff, bookings
SELECT b.seq, email, proyecto, horas_trabajadas, rol, nombre, departamento, puesto, sueldo
FROM bookings b JOIN staff USING (email)
