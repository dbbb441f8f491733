-- Per acquisition quarter: cohort rows whose 20-point FICO and VS4 bands differ, share and mean band shift.
WITH cohort AS (
  SELECT l.borrower_credit_score AS fico_score, s.vs4_trimerge, s.acquisition_quarter
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')
)
SELECT acquisition_quarter, count(*) AS loan_count,
       count(*) FILTER (WHERE floor(fico_score / 20) <> floor(vs4_trimerge / 20)) AS moved_count,
       count(*) FILTER (WHERE floor(fico_score / 20) <> floor(vs4_trimerge / 20)) / count(*) AS moved_share,
       avg(abs(floor(fico_score / 20) - floor(vs4_trimerge / 20))) AS avg_band_shift
FROM cohort GROUP BY acquisition_quarter
