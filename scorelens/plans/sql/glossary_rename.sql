-- Loan rows with glossary names.
SELECT l.loan_identifier, l.reporting_period AS monthly_reporting_period, l.seller_name, l.servicer_name,
       l.original_interest_rate, l.current_interest_rate, l.original_upb, l.current_upb AS current_actual_upb,
       l.original_loan_term, l.origination_date, l.first_payment_date, l.loan_age,
       l.original_ltv AS original_loan_to_value_ratio, l.original_cltv AS original_combined_loan_to_value_ratio,
       l.number_of_borrowers, l.original_dti AS debt_to_income_ratio,
       l.borrower_credit_score AS borrower_credit_score_at_origination,
       l.coborrower_credit_score AS co_borrower_credit_score_at_origination,
       l.first_time_homebuyer_flag AS first_time_home_buyer_indicator, l.loan_purpose, l.property_type,
       l.number_of_units, l.occupancy_status, l.property_state, l.zip3 AS zip_code_short,
       l.mortgage_insurance_pct AS mortgage_insurance_percentage, l.channel,
       l.delinquency_status AS current_loan_delinquency_status, l.modification_flag, l.source_file, l.delivered_at
FROM loan_snapshots l
