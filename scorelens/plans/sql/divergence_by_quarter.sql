-- Valid comparison rows per quarter and divergence category.
WITH m AS (
  SELECT l.loan_identifier AS k, s.acquisition_quarter, s.vs4_current_method, s.vs4_trimerge,
         s.vs4_bimerge_lowest, s.vs4_bimerge_median, s.vs4_bimerge_highest,
         l.borrower_credit_score AS fico_score, l.original_ltv, l.original_dti, l.original_upb,
         l.original_interest_rate, l.loan_purpose, l.property_type, l.number_of_units,
         l.occupancy_status, l.first_time_homebuyer_flag,
         count(*) OVER (PARTITION BY l.loan_identifier) AS n
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
), comparison AS (
  SELECT CAST(k AS VARCHAR) AS loan_identifier, acquisition_quarter, vs4_current_method, vs4_trimerge,
         vs4_bimerge_lowest, vs4_bimerge_median, vs4_bimerge_highest, fico_score, original_ltv,
         original_dti, original_upb, original_interest_rate, loan_purpose, property_type,
         number_of_units, occupancy_status, first_time_homebuyer_flag,
         vs4_trimerge - fico_score AS score_difference,
         abs(vs4_trimerge - fico_score) AS score_abs_diff,
         original_ltv > 80 AS high_ltv_flag, original_dti > 43 AS high_dti_flag
  FROM m
  WHERE n = 1 AND acquisition_quarter IS NOT NULL AND length(acquisition_quarter) <= 10
    AND coalesce(fico_score BETWEEN 300 AND 850, true) AND coalesce(vs4_trimerge BETWEEN 300 AND 850, true)
    AND coalesce(original_ltv BETWEEN 0 AND 100, true) AND coalesce(original_dti BETWEEN 0 AND 100, true)
    AND coalesce(length(loan_purpose) <= 20, true) AND coalesce(length(property_type) <= 20, true)
    AND coalesce(length(occupancy_status) <= 20, true) AND coalesce(length(first_time_homebuyer_flag) <= 1, true)
)
SELECT acquisition_quarter,
       CASE WHEN abs(score_difference) > 50 THEN 'High Divergence'
            WHEN abs(score_difference) > 25 THEN 'Medium Divergence' ELSE 'Low Divergence' END AS divergence_category,
       count(*) AS loan_count
FROM comparison WHERE score_difference IS NOT NULL GROUP BY 1, 2
