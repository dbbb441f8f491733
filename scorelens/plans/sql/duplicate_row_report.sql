-- Rows, distinct rows, repeats and distinct first-column keys of each raw table.
SELECT 'loan_snapshots' AS table_name, (SELECT count(*) FROM loan_snapshots) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_snapshots)) AS distinct_rows,
       (SELECT count(*) FROM loan_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_snapshots)) AS repeated_rows,
       (SELECT count(DISTINCT loan_identifier) FROM loan_snapshots) AS distinct_keys
UNION ALL
SELECT 'vantage_scores', (SELECT count(*) FROM vantage_scores),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vantage_scores)),
       (SELECT count(*) FROM vantage_scores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vantage_scores)),
       (SELECT count(DISTINCT loan_identifier) FROM vantage_scores)
UNION ALL
SELECT 'loan_lines', (SELECT count(*) FROM loan_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_lines)),
       (SELECT count(*) FROM loan_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_lines)),
       (SELECT count(DISTINCT source_file) FROM loan_lines)
