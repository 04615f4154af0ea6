-- uses: staff, dated_reviews
SELECT s.email, departamento, max(review_date) AS last_review, (DATE '2025-12-31' - last_review)::INTEGER AS days_since
FROM staff s LEFT JOIN dated_reviews r ON r.email = s.email AND review_date <= DATE '2025-12-31'
GROUP BY s.email, departamento HAVING last_review IS NULL OR days_since > 90
