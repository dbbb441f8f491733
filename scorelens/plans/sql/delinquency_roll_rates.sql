WITH months AS (
  SELECT loan_identifier, date_trunc('month', reporting_period)::DATE AS month, delivered_at,
         trim(delinquency_status, ' ')::INT AS status
  FROM loan_performance WHERE regexp_full_match(trim(delinquency_status, ' '), '[0-9]{1,3}')
), chosen AS (
  SELECT loan_identifier, month, status FROM months
  QUALIFY row_number() OVER (PARTITION BY loan_identifier, month ORDER BY delivered_at DESC, status DESC) = 1
), moves AS (
  SELECT a.status AS from_status, b.status AS to_status, count(*) AS moves
  FROM chosen a JOIN chosen b ON a.loan_identifier = b.loan_identifier AND b.month = a.month + INTERVAL 1 MONTH
  GROUP BY a.status, b.status
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_status) AS share FROM moves
