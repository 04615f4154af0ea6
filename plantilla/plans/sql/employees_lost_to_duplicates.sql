-- uses: judged_rows
SELECT source_table, email, min(seq) AS kept_seq, min(seq) FILTER (is_valid) AS first_valid_seq,
       count(*) FILTER (is_valid) AS n_valid
FROM judged_rows WHERE FILLED(email)
GROUP BY source_table, email HAVING bool_or(is_first AND NOT is_valid) AND n_valid > 0
