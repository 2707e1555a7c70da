SELECT Canal, SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, ProductKey, OrderDateKey, SalesAmount,
    concat_ws(',',
        CASE WHEN order_day IS NULL THEN 'bad_date' END,
        CASE WHEN ProductKey IS NULL THEN 'no_product' WHEN listed IS NULL THEN 'unlisted_product' END,
        CASE WHEN OrderQuantity + UnitPrice + DiscountAmount + ProductStandardCost + TotalProductCost + SalesAmount
                  + TaxAmt + Freight IS NULL THEN 'null_measure' END) AS reasons
FROM deliveries LEFT JOIN (SELECT ProductKey, true AS listed FROM src_product) USING (ProductKey)
WHERE reasons <> ''
