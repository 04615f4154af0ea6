-- uses: dated_reviews
SELECT email, seq, review_date, rendimiento, feedback_ultimo_mes FROM dated_reviews
QUALIFY row_number() OVER (PARTITION BY email ORDER BY review_date DESC, seq DESC) = 1
