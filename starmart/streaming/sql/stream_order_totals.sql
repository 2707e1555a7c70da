SELECT Canal, SalesOrderNumber, count(*) AS line_count, count(*) FILTER (RevisionNumber > 1) AS revised_lines,
    sum(OrderQuantity)::BIGINT AS units, sum(SalesAmount)::DECIMAL(29, 4) AS revenue,
    sum(Lucro)::DECIMAL(29, 4) AS profit, last_loaded_at
FROM current_lines
JOIN (SELECT Canal, SalesOrderNumber, max(LoadedAt) AS last_loaded_at FROM lines GROUP BY ALL)
    USING (Canal, SalesOrderNumber)
GROUP BY ALL
