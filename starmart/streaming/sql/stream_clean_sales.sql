SELECT Canal, SalesOrderNumber, SalesOrderLineNumber, ProductKey, ClienteKey, SalesTerritoryKey, OrderDate,
    OrderQuantity, SalesAmount, Lucro, Margem_Pct, Ticket_Medio, Receita_Liquida, LoadedAt
FROM lines
