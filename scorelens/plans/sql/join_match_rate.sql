-- Merged rows, matches, match rate in percent and the share of loan rows that found a score.
WITH m AS (SELECT count(*) AS merged_rows, count(s.loan_identifier) AS matches FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier),
cov AS (
  SELECT count(*) AS loans,
         count(*) FILTER (WHERE loan_identifier IN (SELECT loan_identifier FROM vantage_scores)) AS covered
  FROM loan_snapshots
)
SELECT merged_rows, matches,
       CASE WHEN merged_rows = 0 THEN 0.0 ELSE 100.0 * matches / merged_rows END AS match_rate,
       CASE WHEN loans = 0 THEN 0.0 ELSE covered / loans END AS coverage
FROM m, cov
