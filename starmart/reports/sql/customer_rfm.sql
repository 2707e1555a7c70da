SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT CustomerKey AS ClienteKey, (DATE '2015-01-01' - max(order_day))::INT AS recency_days,
        count(DISTINCT SalesOrderNumber) AS order_count, sum(SalesAmount)::DECIMAL(29, 4) AS revenue
    FROM lines WHERE CustomerKey IS NOT NULL AND order_day < DATE '2015-01-01' GROUP BY CustomerKey
)
