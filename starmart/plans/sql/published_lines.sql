-- The published fact without VendaKey, whose order within a channel is open.
SELECT OrderDateKey AS TempoKey, ProductKey AS ProdutoKey, ClienteKey, SalesTerritoryKey AS TerritorioKey,
    (CASE Canal WHEN 'Internet' THEN 1 ELSE 2 END)::BIGINT AS CanalKey, SalesOrderNumber AS NumeroPedido,
    SalesOrderLineNumber AS LinhaPedido, OrderQuantity AS Quantidade, UnitPrice AS PrecoUnitario,
    DiscountAmount AS Desconto, ProductStandardCost AS CustoPadrao, TotalProductCost AS CustoTotal,
    SalesAmount AS Receita, TaxAmt AS Imposto, Freight AS Frete, Lucro, Margem_Pct, Ticket_Medio AS TicketMedio,
    Receita_Liquida AS ReceitaLiquida, Canal, Ano, Mes, Trimestre,
    strftime(OrderDate, '%Y-%m-%d') AS DataPedido, strftime(ShipDate, '%Y-%m-%d') AS DataEnvio
FROM lines
