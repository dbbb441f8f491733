-- Keys on more than one merged row.
SELECT l.loan_identifier, count(*) AS row_count FROM loan_snapshots l JOIN vantage_scores s ON l.loan_identifier = s.loan_identifier GROUP BY 1 HAVING count(*) > 1
