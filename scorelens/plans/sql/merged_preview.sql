-- Five merged rows in key, rate, balance, VS4 order.
SELECT l.loan_identifier, l.original_interest_rate, l.original_upb, s.vs4_trimerge, s.vs4_current_method
FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST LIMIT 5
