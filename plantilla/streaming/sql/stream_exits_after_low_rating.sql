-- uses: dated_reviews, usable_changes
SELECT seq, cambio_id, email, review_date, vigente_desde::DATE AS exit_date,
       (exit_date - review_date)::INTEGER AS days_between
FROM dated_reviews JOIN usable_changes USING (email)
WHERE rendimiento = 'Bajo' AND operacion = 'baja' AND days_between BETWEEN 0 AND 90
