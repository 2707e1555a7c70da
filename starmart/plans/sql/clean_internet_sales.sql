SELECT ProductKey, OrderDateKey, CustomerKey, SalesTerritoryKey, SalesOrderNumber, SalesOrderLineNumber,
    OrderQuantity, UnitPrice, DiscountAmount, ProductStandardCost, TotalProductCost, SalesAmount, TaxAmt, Freight,
    OrderDate, ShipDate, Lucro, Margem_Pct, Ticket_Medio, Receita_Liquida, Canal, Ano, Mes, Trimestre
FROM lines WHERE Canal = 'Internet'
