WITH months AS (
  SELECT loan_identifier, date_trunc('month', reporting_period)::DATE AS month, delivered_at, zero_balance_code,
         CASE WHEN regexp_full_match(trim(delinquency_status, ' '), '[0-9]{1,3}')
              THEN trim(delinquency_status, ' ')::INT END AS status
  FROM loan_performance
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_identifier, month
                               ORDER BY status IS NULL, delivered_at DESC, status DESC) AS place
  FROM months
), loans AS (
  SELECT loan_identifier, min(month) AS first_month, max(month) AS last_month,
         min(month) FILTER (place = 1 AND status >= 3) AS default_month,
         bool_or(zero_balance_code IS NOT NULL) AS ended
  FROM ranked GROUP BY loan_identifier
)
SELECT *, CASE WHEN first_month > (SELECT max(month) FROM months) - INTERVAL 12 MONTH THEN NULL
               ELSE coalesce(default_month <= first_month + INTERVAL 12 MONTH, false) END AS defaulted_12m
FROM loans
