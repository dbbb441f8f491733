-- Merged rows breaking the column contract, with the broken rules in order.
WITH r AS (
  SELECT l.loan_identifier, s.acquisition_quarter, l.loan_purpose, l.property_type, l.occupancy_status,
         l.first_time_homebuyer_flag,
         list_filter([
           CASE WHEN s.acquisition_quarter IS NULL THEN 'quarter_required' END,
           CASE WHEN length(s.acquisition_quarter) > 10 THEN 'quarter_width' END,
           CASE WHEN length(l.loan_purpose) > 20 THEN 'purpose_width' END,
           CASE WHEN length(l.property_type) > 20 THEN 'property_type_width' END,
           CASE WHEN length(l.occupancy_status) > 20 THEN 'occupancy_width' END,
           CASE WHEN length(l.first_time_homebuyer_flag) > 1 THEN 'homebuyer_width' END], lambda x: x IS NOT NULL) AS violations
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
)
SELECT * FROM r WHERE len(violations) > 0
