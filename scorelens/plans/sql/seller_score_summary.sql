-- Per seller, trimmed and upper-cased: cohort size, mean scores, difference spread, delinquency rate.
WITH cohort AS (
  SELECT l.loan_identifier, l.borrower_credit_score AS fico_score, s.vs4_trimerge,
         l.delinquency_status, l.seller_name, s.acquisition_quarter,
         CASE WHEN NOT starts_with(trim(l.delinquency_status), '-')
                   AND regexp_matches(trim(l.delinquency_status), '[1-9]') THEN 1 ELSE 0 END AS is_delinquent
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')
)
SELECT upper(trim(seller_name)) AS seller_name, count(*) AS loan_count,
       avg(fico_score) AS avg_fico, avg(vs4_trimerge) AS avg_vs4,
       avg(vs4_trimerge - fico_score) AS avg_score_diff,
       stddev_samp(vs4_trimerge - fico_score) AS stddev_score_diff,
       avg(is_delinquent) AS delinquency_rate
FROM cohort GROUP BY 1
