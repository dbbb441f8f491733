-- Per seller: valid comparison rows with both scores, and the share in each divergence category.
WITH m AS (
  SELECT l.*, s.acquisition_quarter, s.vs4_trimerge, count(*) OVER (PARTITION BY l.loan_identifier) AS n
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
), comparison AS (
  SELECT upper(trim(seller_name)) AS seller_name, abs(vs4_trimerge - borrower_credit_score) AS gap
  FROM m
  WHERE n = 1 AND acquisition_quarter IS NOT NULL AND length(acquisition_quarter) <= 10
    AND borrower_credit_score BETWEEN 300 AND 850 AND vs4_trimerge BETWEEN 300 AND 850
    AND coalesce(original_ltv BETWEEN 0 AND 100, true) AND coalesce(original_dti BETWEEN 0 AND 100, true)
    AND coalesce(length(loan_purpose) <= 20, true) AND coalesce(length(property_type) <= 20, true)
    AND coalesce(length(occupancy_status) <= 20, true) AND coalesce(length(first_time_homebuyer_flag) <= 1, true)
)
SELECT seller_name, count(*) AS loan_count,
       avg(CASE WHEN gap <= 25 THEN 1.0 ELSE 0.0 END) AS low_share,
       avg(CASE WHEN gap > 25 AND gap <= 50 THEN 1.0 ELSE 0.0 END) AS medium_share,
       avg(CASE WHEN gap > 50 THEN 1.0 ELSE 0.0 END) AS high_share
FROM comparison GROUP BY 1
