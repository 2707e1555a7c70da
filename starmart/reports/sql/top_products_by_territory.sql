SELECT TerritorioKey, Ano,
    (row_number() OVER (PARTITION BY TerritorioKey, Ano ORDER BY revenue DESC, ProductKey))::INT AS revenue_rank,
    ProductKey AS ProdutoKey, EnglishProductName AS NomeProduto, revenue,
    (100 * revenue)::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY TerritorioKey, Ano), 0)::DOUBLE AS share_pct
FROM (
    SELECT SalesTerritoryKey AS TerritorioKey, Ano, ProductKey, sum(SalesAmount)::DECIMAL(29, 4) AS revenue
    FROM lines WHERE SalesTerritoryKey IS NOT NULL AND Ano IS NOT NULL AND ProductKey IS NOT NULL GROUP BY ALL
) LEFT JOIN src_product USING (ProductKey)
QUALIFY revenue_rank <= 10
