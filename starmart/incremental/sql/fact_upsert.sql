SELECT Canal, SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, LoadedAt, OrderDateKey, ProductKey, ClienteKey,
    SalesTerritoryKey, OrderQuantity, SalesAmount, TotalProductCost
FROM current_lines
