-- Merged rows breaking each comparison-table rule.
WITH m AS (
  SELECT l.*, s.acquisition_quarter, s.vs4_trimerge, count(*) OVER (PARTITION BY l.loan_identifier) AS n
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
)
SELECT 'chk_fico_range' AS rule, count(*) FILTER (WHERE borrower_credit_score NOT BETWEEN 300 AND 850) AS violating_rows FROM m
UNION ALL SELECT 'chk_vs4_range', count(*) FILTER (WHERE vs4_trimerge NOT BETWEEN 300 AND 850) FROM m
UNION ALL SELECT 'chk_ltv_range', count(*) FILTER (WHERE original_ltv NOT BETWEEN 0 AND 100) FROM m
UNION ALL SELECT 'chk_dti_range', count(*) FILTER (WHERE original_dti NOT BETWEEN 0 AND 100) FROM m
UNION ALL SELECT 'quarter_required', count(*) FILTER (WHERE acquisition_quarter IS NULL) FROM m
UNION ALL SELECT 'quarter_width', count(*) FILTER (WHERE length(acquisition_quarter) > 10) FROM m
UNION ALL SELECT 'purpose_width', count(*) FILTER (WHERE length(loan_purpose) > 20) FROM m
UNION ALL SELECT 'property_type_width', count(*) FILTER (WHERE length(property_type) > 20) FROM m
UNION ALL SELECT 'occupancy_width', count(*) FILTER (WHERE length(occupancy_status) > 20) FROM m
UNION ALL SELECT 'homebuyer_width', count(*) FILTER (WHERE length(first_time_homebuyer_flag) > 1) FROM m
UNION ALL SELECT 'primary_key', count(*) FILTER (WHERE n > 1) FROM m
