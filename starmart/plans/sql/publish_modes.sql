SELECT Canal, SalesOrderNumber, SalesOrderLineNumber, SalesAmount,
    strftime(OrderDate, '%Y-%m-%d') AS OrderDate, strftime(ShipDate, '%Y-%m-%d') AS ShipDate
FROM deliveries
