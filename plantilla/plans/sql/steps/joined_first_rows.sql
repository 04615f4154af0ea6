-- uses: first_employees, first_assignments, first_reviews
SELECT e.* EXCLUDE (seq), a.* EXCLUDE (seq, email), r.* EXCLUDE (seq, email)
FROM first_employees e JOIN first_assignments a USING (email) JOIN first_reviews r USING (email)
