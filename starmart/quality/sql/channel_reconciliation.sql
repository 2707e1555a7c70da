WITH numbered AS (SELECT *, row_number() OVER (ORDER BY Canal) AS VendaKey FROM lines)
SELECT scope AS Canal, count(VendaKey) AS source_rows, count(VendaKey) AS fact_rows,
    coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS source_revenue,
    coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS fact_revenue,
    min(VendaKey) AS first_key, max(VendaKey) AS last_key,
    coalesce(sum(SalesAmount) FILTER (ProductKey IS NULL), 0)::DECIMAL(29, 4) AS revenue_without_product,
    coalesce(sum(SalesAmount) FILTER (order_day IS NULL), 0)::DECIMAL(29, 4) AS revenue_without_date
FROM (SELECT unnest(['Internet', 'Reseller', 'Total']) AS scope) LEFT JOIN numbered ON scope IN (Canal, 'Total')
GROUP BY scope
