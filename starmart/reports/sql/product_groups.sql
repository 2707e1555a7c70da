WITH RECURSIVE counted AS (SELECT *, count(*) OVER (PARTITION BY ProductKey) AS orders FROM order_contents),
links AS (
    SELECT a.ProductKey AS a, b.ProductKey AS b
    FROM counted a JOIN counted b USING (Canal, SalesOrderNumber)
    WHERE a.ProductKey <> b.ProductKey
    GROUP BY a.ProductKey, b.ProductKey HAVING count(*) >= 3 AND count(*) * 10 >= max(greatest(a.orders, b.orders))
),
reached(product, other) AS (
    SELECT ProductKey, ProductKey FROM order_contents
    UNION
    SELECT product, b FROM reached JOIN links ON a = other
)
SELECT product AS ProdutoKey, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY product
