-- Every merged row shaped to the candidate columns of the comparison table.
SELECT CAST(l.loan_identifier AS VARCHAR) AS loan_identifier, s.acquisition_quarter, s.vs4_current_method,
       s.vs4_trimerge, s.vs4_bimerge_lowest, s.vs4_bimerge_median, s.vs4_bimerge_highest,
       l.borrower_credit_score AS fico_score, l.original_ltv, l.original_dti, l.original_upb,
       l.original_interest_rate, l.loan_purpose, l.property_type, l.number_of_units, l.occupancy_status,
       l.first_time_homebuyer_flag
FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
