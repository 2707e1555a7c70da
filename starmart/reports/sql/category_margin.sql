SELECT Categoria, count(*) AS line_count, sum(SalesAmount)::DECIMAL(29, 4) AS revenue,
    sum(Lucro)::DECIMAL(29, 4) AS profit, (100 * profit)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_pct
FROM lines LEFT JOIN products USING (ProductKey) GROUP BY Categoria
