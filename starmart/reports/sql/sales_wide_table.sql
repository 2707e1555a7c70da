SELECT Canal, SalesOrderNumber AS NumeroPedido, SalesOrderLineNumber AS LinhaPedido, Ano, l.ProductKey AS ProdutoKey,
    EnglishProductName AS NomeProduto, Categoria, ClienteKey, coalesce(c.Cidade, r.Cidade) AS buyer_city,
    coalesce(c.Pais, r.Pais) AS buyer_country, SalesTerritoryRegion AS Regiao, SalesAmount AS Receita, Lucro
FROM lines l
LEFT JOIN products p ON p.ProductKey = l.ProductKey
LEFT JOIN customers c ON c.CustomerKey = l.CustomerKey
LEFT JOIN resellers r ON r.ResellerKey = l.ResellerKey
LEFT JOIN src_territory t ON t.SalesTerritoryKey = l.SalesTerritoryKey
