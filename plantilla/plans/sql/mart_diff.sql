-- uses: staff, current_staff, mart_rest
SELECT coalesce(o.email, n.email) AS email,
       CASE WHEN o.email IS NULL THEN 'added' WHEN n.email IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       o.departamento AS old_departamento, n.departamento AS new_departamento,
       o.puesto AS old_puesto, n.puesto AS new_puesto, o.sueldo AS old_sueldo, n.sueldo AS new_sueldo
FROM staff o FULL JOIN current_staff n ON o.email = n.email
WHERE coalesce(o.email, n.email) IN (SELECT email FROM mart_rest)
  AND (o.nombre, o.departamento, o.puesto, o.sueldo, o.antiguedad)
      IS DISTINCT FROM (n.nombre, n.departamento, n.puesto, n.sueldo, n.antiguedad)
