-- Merged rows breaking a range rule, with the broken rules in order.
WITH r AS (
  SELECT l.loan_identifier, l.borrower_credit_score AS fico_score, s.vs4_trimerge, l.original_ltv, l.original_dti,
         list_filter([
           CASE WHEN l.borrower_credit_score NOT BETWEEN 300 AND 850 THEN 'chk_fico_range' END,
           CASE WHEN s.vs4_trimerge NOT BETWEEN 300 AND 850 THEN 'chk_vs4_range' END,
           CASE WHEN l.original_ltv NOT BETWEEN 0 AND 100 THEN 'chk_ltv_range' END,
           CASE WHEN l.original_dti NOT BETWEEN 0 AND 100 THEN 'chk_dti_range' END], lambda x: x IS NOT NULL) AS violations
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
)
SELECT * FROM r WHERE len(violations) > 0
