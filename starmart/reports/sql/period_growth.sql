SELECT scope AS Canal,
    coalesce(sum(SalesAmount) FILTER (Ano = 2011), 0)::DECIMAL(29, 4) AS base_revenue,
    coalesce(sum(SalesAmount) FILTER (Ano = 2013), 0)::DECIMAL(29, 4) AS end_revenue,
    (100 * (end_revenue - base_revenue))::DOUBLE / nullif(base_revenue, 0)::DOUBLE AS growth_pct
FROM (SELECT unnest(['Internet', 'Reseller', 'Total']) AS scope) LEFT JOIN lines ON scope IN (Canal, 'Total')
GROUP BY scope
