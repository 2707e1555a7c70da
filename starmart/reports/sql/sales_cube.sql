SELECT grouping(Ano, Canal, Categoria, SalesTerritoryGroup)::INT AS total_mask,
    Ano, Canal, Categoria, SalesTerritoryGroup AS GrupoTerritorio,
    sum(SalesAmount)::DECIMAL(29, 4) AS revenue, sum(Lucro)::DECIMAL(29, 4) AS profit, count(*) AS line_count,
    count(DISTINCT (Canal, SalesOrderNumber)) AS order_count,
    (100 * profit)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_pct
FROM lines LEFT JOIN products USING (ProductKey) LEFT JOIN src_territory USING (SalesTerritoryKey)
GROUP BY CUBE (Ano, Canal, Categoria, SalesTerritoryGroup) HAVING count(*) > 0
