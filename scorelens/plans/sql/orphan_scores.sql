-- Score keys that match no loan, with their score row count.
SELECT loan_identifier, count(*) AS score_rows FROM vantage_scores
WHERE loan_identifier IS NOT NULL
  AND loan_identifier NOT IN (SELECT loan_identifier FROM loan_snapshots WHERE loan_identifier IS NOT NULL)
GROUP BY 1
