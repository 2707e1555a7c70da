WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY Canal, ProductKey) AS orders,
        count(DISTINCT SalesOrderNumber) OVER (PARTITION BY Canal) AS channel_orders
    FROM order_contents
)
SELECT Canal, a.ProductKey AS product_a, b.ProductKey AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence_ab, count(*) / b.orders AS confidence_ba,
    count(*) * a.channel_orders / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b USING (Canal, SalesOrderNumber)
WHERE a.ProductKey < b.ProductKey
GROUP BY Canal, a.ProductKey, b.ProductKey, a.orders, b.orders, a.channel_orders HAVING count(*) >= 3
