SELECT *, (100 * profit)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_pct,
    (100 * sum(profit) OVER kind)::DOUBLE / nullif(sum(revenue) OVER kind, 0)::DOUBLE AS type_margin_pct,
    row_number() OVER (PARTITION BY TipoNegocio ORDER BY revenue DESC, RevendedorKey) AS type_rank
FROM (
    SELECT ResellerKey AS RevendedorKey, TipoNegocio, count(DISTINCT SalesOrderNumber) AS order_count,
        count(DISTINCT ProductKey) AS product_count, coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS revenue,
        coalesce(sum(Lucro), 0)::DECIMAL(29, 4) AS profit
    FROM resellers LEFT JOIN lines USING (ResellerKey) GROUP BY ALL
)
WINDOW kind AS (PARTITION BY TipoNegocio)
