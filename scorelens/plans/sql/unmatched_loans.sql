-- Loans without a score row, with their loan row count.
SELECT loan_identifier, count(*) AS loan_rows FROM loan_snapshots
WHERE loan_identifier NOT IN (SELECT loan_identifier FROM vantage_scores WHERE loan_identifier IS NOT NULL)
GROUP BY 1
