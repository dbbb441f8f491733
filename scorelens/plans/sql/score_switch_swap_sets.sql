-- Per FICO cutoff of the cohort: the VS4 cutoff of at least equal volume, and the loans that swap.
WITH cohort AS (
  SELECT l.borrower_credit_score AS f, s.vs4_trimerge AS v,
         CASE WHEN NOT starts_with(trim(l.delinquency_status), '-')
                   AND regexp_matches(trim(l.delinquency_status), '[1-9]') THEN 1 ELSE 0 END AS late
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
  WHERE l.borrower_credit_score BETWEEN 300 AND 850 AND s.vs4_trimerge BETWEEN 300 AND 850
    AND regexp_matches(trim(l.delinquency_status), '^[+-]?[0-9]+$')
), pairs AS (
  SELECT f, v, count(*) AS n, sum(late) AS late FROM cohort GROUP BY 1, 2
), fico AS (
  SELECT a.f AS cut, sum(b.n) AS approved FROM (SELECT DISTINCT f FROM pairs) a JOIN pairs b ON b.f >= a.f GROUP BY 1
), vs4 AS (
  SELECT a.v AS cut, sum(b.n) AS approved FROM (SELECT DISTINCT v FROM pairs) a JOIN pairs b ON b.v >= a.v GROUP BY 1
), cuts AS (
  SELECT fico.cut AS f, max(vs4.cut) AS v FROM fico JOIN vs4 ON vs4.approved >= fico.approved GROUP BY 1
)
SELECT c.f::INT AS fico_cutoff, c.v::INT AS vs4_cutoff,
       sum(CASE WHEN p.f >= c.f THEN n ELSE 0 END)::BIGINT AS fico_approved,
       sum(CASE WHEN p.v >= c.v THEN n ELSE 0 END)::BIGINT AS vs4_approved,
       sum(CASE WHEN p.v >= c.v AND p.f < c.f THEN n ELSE 0 END)::BIGINT AS swapped_in,
       sum(CASE WHEN p.v >= c.v AND p.f < c.f THEN late ELSE 0 END)::BIGINT AS swapped_in_delinquent,
       sum(CASE WHEN p.f >= c.f AND p.v < c.v THEN n ELSE 0 END)::BIGINT AS swapped_out,
       sum(CASE WHEN p.f >= c.f AND p.v < c.v THEN late ELSE 0 END)::BIGINT AS swapped_out_delinquent
FROM cuts c CROSS JOIN pairs p GROUP BY 1, 2
