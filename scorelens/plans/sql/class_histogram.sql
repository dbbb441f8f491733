-- Forty equal-width FICO bins per class over the class's own range, empty bins included.
WITH cohort AS (
  SELECT l.loan_identifier, l.borrower_credit_score AS fico_score, s.vs4_trimerge,
         l.delinquency_status, l.seller_name, s.acquisition_quarter,
         CASE WHEN NOT starts_with(trim(l.delinquency_status), '-')
                   AND regexp_matches(trim(l.delinquency_status), '[1-9]') THEN 1 ELSE 0 END AS is_delinquent
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')
)
, ranges AS (
  SELECT is_delinquent, min(fico_score) AS vmin, max(fico_score) AS vmax FROM cohort GROUP BY 1
), r AS (
  SELECT is_delinquent, vmin, vmax,
         CASE WHEN vmin = vmax THEN vmin - 0.5 ELSE vmin END::DOUBLE AS lo,
         CASE WHEN vmin = vmax THEN vmax + 0.5 ELSE vmax END::DOUBLE AS hi
  FROM ranges
), binned AS (
  SELECT c.is_delinquent,
         CASE WHEN r.vmin = r.vmax THEN 20
              ELSE least(39, ((c.fico_score - r.vmin) * 40) // (r.vmax - r.vmin)) END AS bin
  FROM cohort c JOIN r USING (is_delinquent)
), counts AS (SELECT is_delinquent, bin, count(*) AS n FROM binned GROUP BY 1, 2)
SELECT r.is_delinquent::INTEGER AS is_delinquent, b.bin::INTEGER AS bin,
       r.lo + b.bin * (r.hi - r.lo) / 40 AS lower, r.lo + (b.bin + 1) * (r.hi - r.lo) / 40 AS upper,
       coalesce(counts.n, 0) AS loan_count
FROM r CROSS JOIN range(0, 40) AS b(bin)
LEFT JOIN counts ON counts.is_delinquent = r.is_delinquent AND counts.bin = b.bin
