-- uses: staff
SELECT email, s.departamento, s.puesto,
       CASE WHEN NOT FILLED(s.puesto) THEN 'missing_title' WHEN p.puesto IS NULL THEN 'unknown_title'
            ELSE 'wrong_department' END AS problem,
       CASE WHEN problem = 'wrong_department' THEN p.departamento END AS expected_departamento
FROM staff s LEFT JOIN puestos p ON p.puesto = s.puesto
WHERE NOT coalesce(p.departamento = s.departamento, false)
