WITH points AS (
    SELECT ProductSubcategoryKey, ln(OrderQuantity) AS y,
        ln(1 - DiscountAmount::DOUBLE / (UnitPrice * OrderQuantity)::DOUBLE) AS x
    FROM lines JOIN src_product USING (ProductKey)
    WHERE Canal = 'Internet' AND ProductSubcategoryKey IS NOT NULL AND OrderQuantity > 0 AND UnitPrice > 0
        AND DiscountAmount >= 0 AND DiscountAmount < UnitPrice * OrderQuantity
)
SELECT ProductSubcategoryKey, count(*) AS line_count,
    CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept
FROM points GROUP BY ProductSubcategoryKey
