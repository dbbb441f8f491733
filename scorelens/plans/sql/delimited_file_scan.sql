-- Typed loan rows of every valid line of the delivered files, with the file name.
WITH g AS (SELECT string_agg(field_name, '|' ORDER BY position) AS header FROM field_glossary),
l AS (
  SELECT source_file, delivered_at, line_number, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM loan_lines
),
p AS (
  SELECT l.*, string_split(t, '|') AS f, t = g.header AS is_header FROM l, g
),
v AS (
  SELECT source_file, delivered_at, line_number, line, t, f, is_header,
         CASE WHEN f[1] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END END AS loan_identifier,
         CASE WHEN f[2] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[2], '^(0[1-9]|1[0-2])[0-9]{4}$') THEN make_date(CAST(f[2][3:6] AS INTEGER), CAST(f[2][1:2] AS INTEGER), 1) END END AS reporting_period,
         CASE WHEN f[3] = '' THEN NULL ELSE f[3] END AS seller_name,
         CASE WHEN f[4] = '' THEN NULL ELSE f[4] END AS servicer_name,
         CASE WHEN f[5] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[5], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f[5] AS DECIMAL(6,3)) END END AS original_interest_rate,
         CASE WHEN f[6] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[6], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f[6] AS DECIMAL(6,3)) END END AS current_interest_rate,
         CASE WHEN f[7] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[7], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f[7] AS DECIMAL(12,2)) END END AS original_upb,
         CASE WHEN f[8] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[8], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f[8] AS DECIMAL(12,2)) END END AS current_upb,
         CASE WHEN f[9] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[9], '^[+-]?[0-9]+$') THEN TRY_CAST(f[9] AS INTEGER) END END AS original_loan_term,
         CASE WHEN f[10] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[10], '^(0[1-9]|1[0-2])[0-9]{4}$') THEN make_date(CAST(f[10][3:6] AS INTEGER), CAST(f[10][1:2] AS INTEGER), 1) END END AS origination_date,
         CASE WHEN f[11] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[11], '^(0[1-9]|1[0-2])[0-9]{4}$') THEN make_date(CAST(f[11][3:6] AS INTEGER), CAST(f[11][1:2] AS INTEGER), 1) END END AS first_payment_date,
         CASE WHEN f[12] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[12], '^[+-]?[0-9]+$') THEN TRY_CAST(f[12] AS INTEGER) END END AS loan_age,
         CASE WHEN f[13] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[13], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f[13] AS DECIMAL(5,2)) END END AS original_ltv,
         CASE WHEN f[14] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[14], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f[14] AS DECIMAL(5,2)) END END AS original_cltv,
         CASE WHEN f[15] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[15], '^[+-]?[0-9]+$') THEN TRY_CAST(f[15] AS INTEGER) END END AS number_of_borrowers,
         CASE WHEN f[16] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[16], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f[16] AS DECIMAL(5,2)) END END AS original_dti,
         CASE WHEN f[17] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[17], '^[+-]?[0-9]+$') THEN TRY_CAST(f[17] AS INTEGER) END END AS borrower_credit_score,
         CASE WHEN f[18] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[18], '^[+-]?[0-9]+$') THEN TRY_CAST(f[18] AS INTEGER) END END AS coborrower_credit_score,
         CASE WHEN f[19] = '' THEN NULL ELSE f[19] END AS first_time_homebuyer_flag,
         CASE WHEN f[20] = '' THEN NULL ELSE f[20] END AS loan_purpose,
         CASE WHEN f[21] = '' THEN NULL ELSE f[21] END AS property_type,
         CASE WHEN f[22] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[22], '^[+-]?[0-9]+$') THEN TRY_CAST(f[22] AS INTEGER) END END AS number_of_units,
         CASE WHEN f[23] = '' THEN NULL ELSE f[23] END AS occupancy_status,
         CASE WHEN f[24] = '' THEN NULL ELSE f[24] END AS property_state,
         CASE WHEN f[25] = '' THEN NULL ELSE f[25] END AS zip3,
         CASE WHEN f[26] = '' THEN NULL ELSE CASE WHEN regexp_matches(f[26], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f[26] AS DECIMAL(5,2)) END END AS mortgage_insurance_pct,
         CASE WHEN f[27] = '' THEN NULL ELSE f[27] END AS channel,
         CASE WHEN f[28] = '' THEN NULL ELSE f[28] END AS delinquency_status,
         CASE WHEN f[29] = '' THEN NULL ELSE f[29] END AS modification_flag
  FROM p
),
classified AS (
  SELECT *,
    CASE WHEN is_header THEN 'header'
         WHEN regexp_full_match(t, '\s*') THEN 'blank'
         WHEN len(f) <> 29 THEN 'field_count'
         WHEN (f[1] <> '' AND loan_identifier IS NULL)
      OR (f[2] <> '' AND reporting_period IS NULL)
      OR (f[5] <> '' AND original_interest_rate IS NULL)
      OR (f[6] <> '' AND current_interest_rate IS NULL)
      OR (f[7] <> '' AND original_upb IS NULL)
      OR (f[8] <> '' AND current_upb IS NULL)
      OR (f[9] <> '' AND original_loan_term IS NULL)
      OR (f[10] <> '' AND origination_date IS NULL)
      OR (f[11] <> '' AND first_payment_date IS NULL)
      OR (f[12] <> '' AND loan_age IS NULL)
      OR (f[13] <> '' AND original_ltv IS NULL)
      OR (f[14] <> '' AND original_cltv IS NULL)
      OR (f[15] <> '' AND number_of_borrowers IS NULL)
      OR (f[16] <> '' AND original_dti IS NULL)
      OR (f[17] <> '' AND borrower_credit_score IS NULL)
      OR (f[18] <> '' AND coborrower_credit_score IS NULL)
      OR (f[22] <> '' AND number_of_units IS NULL)
      OR (f[26] <> '' AND mortgage_insurance_pct IS NULL) THEN 'bad_value'
         ELSE 'valid' END AS status
  FROM v
)
SELECT loan_identifier, reporting_period, seller_name, servicer_name, original_interest_rate, current_interest_rate, original_upb, current_upb, original_loan_term, origination_date, first_payment_date, loan_age, original_ltv, original_cltv, number_of_borrowers, original_dti, borrower_credit_score, coborrower_credit_score, first_time_homebuyer_flag, loan_purpose, property_type, number_of_units, occupancy_status, property_state, zip3, mortgage_insurance_pct, channel, delinquency_status, modification_flag, source_file FROM classified WHERE status = 'valid'
