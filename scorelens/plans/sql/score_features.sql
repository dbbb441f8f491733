-- Difference, ratio (half up, 3 places) and absolute difference of VS4 against FICO per merged row.
SELECT l.loan_identifier, l.borrower_credit_score AS fico_score, s.vs4_trimerge,
       s.vs4_trimerge - l.borrower_credit_score AS score_difference,
       CASE WHEN l.borrower_credit_score > 0 AND s.vs4_trimerge >= 0
                 AND (2000 * s.vs4_trimerge + l.borrower_credit_score) // (2 * l.borrower_credit_score) < 100000
            THEN (((2000 * s.vs4_trimerge + l.borrower_credit_score) // (2 * l.borrower_credit_score)) * 0.001)::DECIMAL(5,3)
       END AS score_ratio,
       abs(s.vs4_trimerge - l.borrower_credit_score) AS score_abs_diff
FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
