-- uses: bookings
SELECT proyecto, rol, count(*) AS n_bookings, sum(horas_trabajadas)::BIGINT AS total_horas, max(seq) AS last_seq
FROM bookings GROUP BY proyecto, rol
