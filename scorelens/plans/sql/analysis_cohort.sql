-- The modeling cohort: merged rows with both scores in range and a whole-number status, labeled.
WITH cohort AS (
  SELECT l.loan_identifier, l.borrower_credit_score AS fico_score, s.vs4_trimerge,
         l.delinquency_status, l.seller_name, s.acquisition_quarter,
         CASE WHEN NOT starts_with(trim(l.delinquency_status), '-')
                   AND regexp_matches(trim(l.delinquency_status), '[1-9]') THEN 1 ELSE 0 END AS is_delinquent
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')
)
SELECT loan_identifier, fico_score, vs4_trimerge, delinquency_status, is_delinquent FROM cohort
