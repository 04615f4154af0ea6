-- uses: staff
SELECT departamento, (row_number() OVER (PARTITION BY departamento ORDER BY sueldo DESC, email))::INTEGER AS pay_rank,
       email, nombre, puesto, sueldo
FROM staff QUALIFY pay_rank <= 10
