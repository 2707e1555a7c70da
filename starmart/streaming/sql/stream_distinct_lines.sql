SELECT DISTINCT Canal, SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, OrderDateKey, ProductKey, ClienteKey,
    OrderQuantity, SalesAmount
FROM deliveries
