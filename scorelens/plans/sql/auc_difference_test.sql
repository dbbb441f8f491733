-- AUC of both scores over loans on one merged row, their difference, its standard error and z.
WITH merged AS (
  SELECT l.borrower_credit_score AS f, s.vs4_trimerge AS v, trim(l.delinquency_status) AS status,
         count(*) OVER (PARTITION BY l.loan_identifier) AS n
  FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier
), cohort AS (
  SELECT f, v, NOT starts_with(status, '-') AND regexp_matches(status, '[1-9]') AS late
  FROM merged
  WHERE n = 1 AND f BETWEEN 300 AND 850 AND v BETWEEN 300 AND 850 AND regexp_matches(status, '^[+-]?[0-9]+$')
), sizes AS (
  SELECT count(*) FILTER (late) AS p, count(*) FILTER (NOT late) AS n FROM cohort
), fico AS (
  SELECT a.f, (SELECT sum(CASE WHEN b.f > a.f THEN 1 WHEN b.f = a.f THEN 0.5 ELSE 0 END) FROM cohort b WHERE NOT b.late) AS above,
         (SELECT sum(CASE WHEN b.f < a.f THEN 1 WHEN b.f = a.f THEN 0.5 ELSE 0 END) FROM cohort b WHERE b.late) AS below
  FROM (SELECT DISTINCT f FROM cohort) a
), vs4 AS (
  SELECT a.v, (SELECT sum(CASE WHEN b.v > a.v THEN 1 WHEN b.v = a.v THEN 0.5 ELSE 0 END) FROM cohort b WHERE NOT b.late) AS above,
         (SELECT sum(CASE WHEN b.v < a.v THEN 1 WHEN b.v = a.v THEN 0.5 ELSE 0 END) FROM cohort b WHERE b.late) AS below
  FROM (SELECT DISTINCT v FROM cohort) a
), placed AS (
  SELECT late, fico.above / nullif(n, 0) AS fico_place, vs4.above / nullif(n, 0) AS vs4_place,
         CASE WHEN late THEN (vs4.above - fico.above) / nullif(n, 0) ELSE (vs4.below - fico.below) / nullif(p, 0) END AS d
  FROM cohort JOIN fico USING (f) JOIN vs4 USING (v) CROSS JOIN sizes
), found AS (
  SELECT count(*) FILTER (late) AS delinquent, count(*) FILTER (NOT late) AS current,
         avg(fico_place) FILTER (late) AS fico_auc, avg(vs4_place) FILTER (late) AS vs4_auc,
         sqrt(var_samp(d) FILTER (late) / count(*) FILTER (late)
              + var_samp(d) FILTER (NOT late) / count(*) FILTER (NOT late)) AS standard_error
  FROM placed
)
SELECT delinquent, current, fico_auc, vs4_auc, vs4_auc - fico_auc AS auc_difference, standard_error,
       (vs4_auc - fico_auc) / nullif(standard_error, 0) AS z
FROM found
