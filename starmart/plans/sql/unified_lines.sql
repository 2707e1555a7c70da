-- The trusted fact without VendaKey, whose order within a channel is open.
SELECT ProductKey, OrderDateKey, SalesTerritoryKey, SalesOrderNumber, SalesOrderLineNumber,
    OrderQuantity, UnitPrice, DiscountAmount, ProductStandardCost, TotalProductCost, SalesAmount, TaxAmt, Freight,
    OrderDate, ShipDate, Lucro, Margem_Pct, Ticket_Medio, Receita_Liquida, Canal, Ano, Mes, Trimestre, ClienteKey
FROM lines
