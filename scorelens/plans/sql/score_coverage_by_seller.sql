-- Per seller: loan rows, those whose loan has a score row, and their share.
SELECT seller_name,
       count(*) AS loan_rows,
       count(*) FILTER (WHERE loan_identifier IN (SELECT loan_identifier FROM vantage_scores WHERE loan_identifier IS NOT NULL)) AS scored_rows,
       scored_rows / loan_rows AS coverage
FROM loan_snapshots
GROUP BY seller_name
