WITH dated AS (
    SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY Canal, ClienteKey))::DATE AS cohort_month
    FROM lines WHERE order_day IS NOT NULL AND ClienteKey IS NOT NULL
),
sizes AS (SELECT Canal, cohort_month, count(DISTINCT ClienteKey) AS cohort_size FROM dated GROUP BY ALL)
SELECT Canal, cohort_month, date_diff('month', cohort_month, order_day)::INT AS months_since, cohort_size,
    count(DISTINCT ClienteKey) AS active_buyers, 100 * active_buyers / cohort_size AS retention_pct,
    sum(SalesAmount)::DECIMAL(29, 4) AS revenue
FROM dated JOIN sizes USING (Canal, cohort_month) GROUP BY Canal, cohort_month, months_since, cohort_size
