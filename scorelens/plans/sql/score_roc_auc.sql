-- Rank AUC of each score as a delinquency ranker, lower scores riskier, ties one half.
WITH cohort AS (
  SELECT l.loan_identifier, l.borrower_credit_score AS fico_score, s.vs4_trimerge,
         l.delinquency_status, l.seller_name, s.acquisition_quarter,
         CASE WHEN NOT starts_with(trim(l.delinquency_status), '-')
                   AND regexp_matches(trim(l.delinquency_status), '[1-9]') THEN 1 ELSE 0 END AS is_delinquent
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')
)
, long AS (
  SELECT 'fico_score' AS score, fico_score AS v, is_delinquent FROM cohort
  UNION ALL SELECT 'vs4_trimerge', vs4_trimerge, is_delinquent FROM cohort
), counts AS (
  SELECT score, v, sum(is_delinquent) AS pos, sum(1 - is_delinquent) AS neg FROM long GROUP BY 1, 2
), ranked AS (
  SELECT *, sum(neg) OVER (PARTITION BY score ORDER BY v DESC ROWS UNBOUNDED PRECEDING) - neg AS neg_above
  FROM counts
)
SELECT score,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_above + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives
FROM ranked GROUP BY score
