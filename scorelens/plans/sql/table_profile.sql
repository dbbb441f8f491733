-- Rows and columns of each stage.
SELECT 'loans' AS stage_name, (SELECT count(*) FROM loan_snapshots) AS row_count, 31 AS column_count
UNION ALL SELECT 'scores', (SELECT count(*) FROM vantage_scores), 7
UNION ALL SELECT 'merged', (SELECT count(*) FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier), 38
UNION ALL SELECT 'cohort', (SELECT count(*) FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')), 5
