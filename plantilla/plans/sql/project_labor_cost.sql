-- uses: staff, bookings
SELECT proyecto, departamento, count(DISTINCT email) AS n_people, sum(horas_trabajadas)::BIGINT AS total_horas,
       sum(cost) AS labor_cost
FROM (
    SELECT *, sueldo * horas_trabajadas / sum(horas_trabajadas) OVER (PARTITION BY email) AS cost
    FROM bookings JOIN staff USING (email) WHERE horas_trabajadas > 0
) GROUP BY proyecto, departamento
