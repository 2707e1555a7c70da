SELECT ProductKey AS ProdutoKey,
    coalesce(sum(SalesAmount) FILTER (Canal = 'Internet'), 0)::DECIMAL(29, 4) AS internet_revenue,
    coalesce(sum(SalesAmount) FILTER (Canal = 'Reseller'), 0)::DECIMAL(29, 4) AS reseller_revenue,
    (100 * sum(Lucro) FILTER (Canal = 'Internet'))::DOUBLE / nullif(internet_revenue, 0)::DOUBLE AS internet_margin_pct,
    (100 * sum(Lucro) FILTER (Canal = 'Reseller'))::DOUBLE / nullif(reseller_revenue, 0)::DOUBLE AS reseller_margin_pct,
    MargemPotencial_Pct, count(*) FILTER (SalesAmount > 0 AND SalesAmount < TotalProductCost) AS below_cost_lines
FROM products JOIN lines USING (ProductKey) GROUP BY ProductKey, MargemPotencial_Pct
