-- uses: bookings
SELECT proyecto, sum(n)::BIGINT AS n_bookings, count(*) AS n_people, sum(horas)::BIGINT AS total_horas,
       first(email ORDER BY horas DESC, email) AS top_email, max(horas) / nullif(sum(horas), 0) AS top_share
FROM (SELECT proyecto, email, count(*) AS n, sum(horas_trabajadas) AS horas FROM bookings GROUP BY proyecto, email)
GROUP BY proyecto
