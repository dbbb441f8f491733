-- Distinct loan rows per reporting month and delinquency status.
SELECT reporting_period, delinquency_status, count(*) AS row_count
FROM (SELECT DISTINCT * FROM loan_snapshots) GROUP BY 1, 2
