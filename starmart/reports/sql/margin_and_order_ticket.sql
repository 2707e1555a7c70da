SELECT coalesce(lines.Canal, 'Total') AS Canal,
    coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS revenue, coalesce(sum(Lucro), 0)::DECIMAL(29, 4) AS profit,
    (100 * profit)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_pct,
    count(DISTINCT (lines.Canal, SalesOrderNumber)) AS order_count,
    revenue::DOUBLE / nullif(order_count, 0) AS order_ticket
FROM lines GROUP BY ROLLUP (lines.Canal)
