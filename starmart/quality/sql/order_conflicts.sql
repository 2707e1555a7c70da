SELECT Canal, SalesOrderNumber AS NumeroPedido,
    concat_ws(',', if(count(DISTINCT ClienteKey) > 1, 'buyer', NULL),
                   if(count(DISTINCT SalesTerritoryKey) > 1, 'territory', NULL),
                   if(count(DISTINCT order_day) > 1, 'date', NULL)) AS conflicts,
    count(*) AS line_count, sum(SalesAmount)::DECIMAL(29, 4) AS revenue
FROM lines GROUP BY Canal, SalesOrderNumber HAVING conflicts != ''
