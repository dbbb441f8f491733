-- Nulls and distinct non-null values of every column of the loan and score tables.
WITH lv AS (SELECT COLUMNS(*)::VARCHAR FROM loan_snapshots),
sv AS (SELECT COLUMNS(*)::VARCHAR FROM vantage_scores),
l AS (SELECT * FROM lv UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s AS (SELECT * FROM sv UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT 'loan_snapshots' AS table_name, column_name, count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM l GROUP BY column_name
UNION ALL
SELECT 'vantage_scores', column_name, count(*) FILTER (WHERE value IS NULL), count(DISTINCT value)
FROM s GROUP BY column_name
