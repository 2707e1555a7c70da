SELECT Canal, TerritorioKey, Ano, count(*) FILTER (days >= 0) AS shipped_lines,
    count(*) FILTER (days IS NULL) AS unshipped_lines, count(*) FILTER (days < 0) AS early_lines,
    avg(days) FILTER (days >= 0) AS mean_days,
    (list(days ORDER BY days) FILTER (days >= 0))[(shipped_lines * 50 + 99) // 100] AS median_days,
    (list(days ORDER BY days) FILTER (days >= 0))[(shipped_lines * 95 + 99) // 100] AS p95_days
FROM (SELECT Canal, SalesTerritoryKey AS TerritorioKey, Ano, (ShipDate::DATE - order_day)::INT AS days FROM lines)
WHERE Ano IS NOT NULL GROUP BY Canal, TerritorioKey, Ano
