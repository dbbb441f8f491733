WITH outcomes AS (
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
), spans AS (
  SELECT year(first_month) || 'Q' || quarter(first_month) AS vintage, default_month IS NOT NULL AS defaulted,
         date_diff('month', first_month, coalesce(default_month, last_month))::INT AS months
  FROM outcomes
), ages AS (
  SELECT vintage, unnest(range(0, max(months) + 1))::INT AS age FROM spans GROUP BY vintage
), counts AS (
  SELECT vintage, age, count(*) FILTER (months >= age) AS at_risk, count(*) FILTER (months = age AND defaulted) AS defaults
  FROM ages JOIN spans USING (vintage) GROUP BY vintage, age
)
SELECT a.vintage, a.age AS months_since_acquisition, a.at_risk AS loans_at_risk, a.defaults,
       1 - product(1 - b.defaults / b.at_risk) AS cumulative_default_rate
FROM counts a JOIN counts b ON a.vintage = b.vintage AND b.age <= a.age
GROUP BY ALL
