WITH checks(Canal, key_name, value, found, amount) AS (
    SELECT Canal, 'ProdutoKey', ProductKey, ProductKey IN (SELECT ProductKey FROM src_product), SalesAmount FROM lines
    UNION ALL
    SELECT Canal, 'TempoKey', OrderDateKey, OrderDateKey IN (SELECT DateKey FROM calendar), SalesAmount FROM lines
    UNION ALL
    SELECT Canal, 'TerritorioKey', SalesTerritoryKey,
        SalesTerritoryKey IN (SELECT SalesTerritoryKey FROM src_territory), SalesAmount
    FROM lines
    UNION ALL
    SELECT Canal, 'ClienteKey', ClienteKey,
        CASE Canal WHEN 'Internet' THEN ClienteKey IN (SELECT CustomerKey FROM src_customer)
                   ELSE ClienteKey IN (SELECT ResellerKey FROM src_reseller) END, SalesAmount
    FROM lines
)
SELECT Canal, key_name,
    count(amount) FILTER (found) AS matched_lines,
    count(amount) FILTER (value IS NULL) AS null_lines,
    count(value) FILTER (NOT found) AS orphan_lines,
    count(DISTINCT value) FILTER (NOT found) AS orphan_keys,
    coalesce(sum(amount) FILTER (value IS NOT NULL AND NOT found), 0)::DECIMAL(29, 4) AS orphan_revenue
FROM (SELECT Canal, unnest(['ProdutoKey', 'TerritorioKey', 'ClienteKey', 'TempoKey']) AS key_name FROM channels)
LEFT JOIN checks USING (Canal, key_name)
GROUP BY Canal, key_name
