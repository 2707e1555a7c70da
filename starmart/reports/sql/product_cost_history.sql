WITH changes AS (
    SELECT ProductKey AS ProdutoKey, order_day AS valid_from, max(ProductStandardCost) AS standard_cost
    FROM deliveries WHERE ProductKey IS NOT NULL AND ProductStandardCost IS NOT NULL AND order_day IS NOT NULL
    GROUP BY ProductKey, order_day
    QUALIFY standard_cost IS DISTINCT FROM lag(standard_cost) OVER (PARTITION BY ProductKey ORDER BY order_day)
)
SELECT ProdutoKey, (row_number() OVER in_time)::INT AS version_number, standard_cost, valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY ProdutoKey ORDER BY valid_from)
