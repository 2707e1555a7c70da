SELECT order_day, Canal, SalesTerritoryGroup AS GrupoTerritorio, count(*) AS line_count,
    count(*) FILTER (LoadedAt::DATE - order_day > 7) AS late_lines,
    sum(SalesAmount)::DECIMAL(29, 4) AS revenue, sum(Lucro)::DECIMAL(29, 4) AS profit
FROM lines LEFT JOIN src_territory USING (SalesTerritoryKey) WHERE order_day IS NOT NULL GROUP BY ALL
