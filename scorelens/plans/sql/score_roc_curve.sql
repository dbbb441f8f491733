-- ROC points of each score with thresholds ascending, thinned, origin first.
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
), pts AS (
  SELECT score, v,
         sum(neg) OVER (PARTITION BY score ORDER BY v ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY score ORDER BY v ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY score) AS n_all, sum(pos) OVER (PARTITION BY score) AS p_all
  FROM counts
), steps AS (
  SELECT *, lag(fp) OVER w AS pfp, lag(tp) OVER w AS ptp, lead(fp) OVER w AS nfp, lead(tp) OVER w AS ntp
  FROM pts WINDOW w AS (PARTITION BY score ORDER BY v)
), kept AS (
  SELECT * FROM steps
  WHERE p_all > 0 AND n_all > 0
    AND (pfp IS NULL OR nfp IS NULL OR nfp - fp <> fp - pfp OR ntp - tp <> tp - ptp)
)
SELECT score, v::INTEGER AS threshold, fp / n_all AS fpr, tp / p_all AS tpr FROM kept
UNION ALL
SELECT DISTINCT score, NULL::INTEGER, 0.0::DOUBLE, 0.0::DOUBLE FROM kept
