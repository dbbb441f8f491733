-- Delinquency rate per 20-point band of FICO and of VS4.
WITH cohort AS (
  SELECT l.loan_identifier, l.borrower_credit_score AS fico_score, s.vs4_trimerge,
         l.delinquency_status, l.seller_name, s.acquisition_quarter,
         CASE WHEN NOT starts_with(trim(l.delinquency_status), '-')
                   AND regexp_matches(trim(l.delinquency_status), '[1-9]') THEN 1 ELSE 0 END AS is_delinquent
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')
)
, bands AS (
  SELECT 'fico_score' AS score, (floor(fico_score / 20) * 20)::INTEGER AS band_start, is_delinquent FROM cohort
  UNION ALL
  SELECT 'vs4_trimerge', (floor(vs4_trimerge / 20) * 20)::INTEGER, is_delinquent FROM cohort
)
SELECT score, band_start, count(*) AS loan_count, sum(is_delinquent)::BIGINT AS delinquent_count,
       sum(is_delinquent) / count(*) AS delinquency_rate
FROM bands GROUP BY 1, 2
