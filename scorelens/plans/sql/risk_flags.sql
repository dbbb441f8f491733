-- High LTV and high DTI flags of every loan row.
SELECT loan_identifier, reporting_period, original_ltv, original_dti,
       original_ltv > 80 AS high_ltv_flag, original_dti > 43 AS high_dti_flag
FROM loan_snapshots
