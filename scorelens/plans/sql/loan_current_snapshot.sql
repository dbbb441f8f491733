-- One current row per loan: latest reporting month, then latest delivery; ties keep the greatest row.
SELECT loan_identifier, reporting_period, seller_name, servicer_name, original_interest_rate, current_interest_rate, original_upb, current_upb, original_loan_term, origination_date, first_payment_date, loan_age, original_ltv, original_cltv, number_of_borrowers, original_dti, borrower_credit_score, coborrower_credit_score, first_time_homebuyer_flag, loan_purpose, property_type, number_of_units, occupancy_status, property_state, zip3, mortgage_insurance_pct, channel, delinquency_status, modification_flag, source_file, delivered_at FROM loan_snapshots
QUALIFY row_number() OVER (PARTITION BY loan_identifier ORDER BY reporting_period DESC, delivered_at DESC, loan_identifier DESC NULLS LAST, reporting_period DESC NULLS LAST, seller_name DESC NULLS LAST, servicer_name DESC NULLS LAST, original_interest_rate DESC NULLS LAST, current_interest_rate DESC NULLS LAST, original_upb DESC NULLS LAST, current_upb DESC NULLS LAST, original_loan_term DESC NULLS LAST, origination_date DESC NULLS LAST, first_payment_date DESC NULLS LAST, loan_age DESC NULLS LAST, original_ltv DESC NULLS LAST, original_cltv DESC NULLS LAST, number_of_borrowers DESC NULLS LAST, original_dti DESC NULLS LAST, borrower_credit_score DESC NULLS LAST, coborrower_credit_score DESC NULLS LAST, first_time_homebuyer_flag DESC NULLS LAST, loan_purpose DESC NULLS LAST, property_type DESC NULLS LAST, number_of_units DESC NULLS LAST, occupancy_status DESC NULLS LAST, property_state DESC NULLS LAST, zip3 DESC NULLS LAST, mortgage_insurance_pct DESC NULLS LAST, channel DESC NULLS LAST, delinquency_status DESC NULLS LAST, modification_flag DESC NULLS LAST, source_file DESC NULLS LAST, delivered_at DESC NULLS LAST) = 1
