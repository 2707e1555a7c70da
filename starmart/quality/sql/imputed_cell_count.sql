WITH measures AS (
    SELECT unnest(['OrderQuantity', 'UnitPrice', 'DiscountAmount', 'ProductStandardCost', 'TotalProductCost',
                   'SalesAmount', 'TaxAmt', 'Freight']) AS measure_name, unnest(range(1, 9)) AS n
),
gaps AS (
    SELECT Canal, SalesAmount,
        [OrderQuantity IS NULL, UnitPrice IS NULL, DiscountAmount IS NULL, ProductStandardCost IS NULL,
         TotalProductCost IS NULL, SalesAmount IS NULL, TaxAmt IS NULL, Freight IS NULL] AS missing
    FROM deliveries
)
SELECT Canal, measure_name,
    count(*) FILTER (missing[n]) AS filled_cells,
    coalesce(sum(SalesAmount) FILTER (missing[n]), 0)::DECIMAL(29, 4) AS affected_revenue,
    (sum(count(*) FILTER (missing[n])) OVER (PARTITION BY Canal))::BIGINT AS channel_filled_cells,
    count(*) FILTER (list_contains(missing, true)) AS channel_filled_rows
FROM (SELECT unnest(['Internet', 'Reseller']) AS Canal, * FROM measures) LEFT JOIN gaps USING (Canal)
GROUP BY Canal, measure_name
