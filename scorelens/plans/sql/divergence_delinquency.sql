-- Delinquency rate by divergence category and by which score is higher.
WITH cohort AS (
  SELECT l.loan_identifier, l.borrower_credit_score AS fico_score, s.vs4_trimerge,
         l.delinquency_status, l.seller_name, s.acquisition_quarter,
         CASE WHEN NOT starts_with(trim(l.delinquency_status), '-')
                   AND regexp_matches(trim(l.delinquency_status), '[1-9]') THEN 1 ELSE 0 END AS is_delinquent
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')
)
, d AS (SELECT vs4_trimerge - fico_score AS diff, is_delinquent FROM cohort)
SELECT CASE WHEN abs(diff) > 50 THEN 'High Divergence' WHEN abs(diff) > 25 THEN 'Medium Divergence'
            ELSE 'Low Divergence' END AS divergence_category,
       CASE WHEN diff > 0 THEN 'vs4' WHEN diff < 0 THEN 'fico' ELSE 'equal' END AS higher_score,
       count(*) AS loan_count, sum(is_delinquent)::BIGINT AS delinquent_count,
       sum(is_delinquent) / count(*) AS delinquency_rate
FROM d GROUP BY 1, 2
