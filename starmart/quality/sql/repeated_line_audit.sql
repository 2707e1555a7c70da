SELECT Canal, SalesOrderNumber, SalesOrderLineNumber, count(*) AS row_count,
    count(DISTINCT RevisionNumber) AS revision_count,
    sum(SalesAmount)::DECIMAL(29, 4) AS loaded_revenue,
    first(SalesAmount ORDER BY RevisionNumber DESC, LoadedAt DESC)::DECIMAL(29, 4) AS current_revenue,
    (loaded_revenue - current_revenue)::DECIMAL(29, 4) AS overstated_revenue
FROM lines GROUP BY Canal, SalesOrderNumber, SalesOrderLineNumber HAVING count(*) > 1
