WITH months AS (
    SELECT Canal, SalesTerritoryKey AS TerritorioKey, Ano, Mes, sum(SalesAmount) AS revenue
    FROM lines WHERE SalesTerritoryKey IS NOT NULL GROUP BY ALL
),
drops AS (
    SELECT e.Canal, e.TerritorioKey, make_date(e.Ano + 1, e.Mes, 1) AS first_day,
        e.revenue - coalesce(m.revenue, 0) AS lost,
        e.Ano * 12 + e.Mes - row_number() OVER (PARTITION BY e.Canal, e.TerritorioKey ORDER BY e.Ano, e.Mes) AS run
    FROM months e
    LEFT JOIN months m ON m.Canal = e.Canal AND m.TerritorioKey = e.TerritorioKey
        AND m.Ano = e.Ano + 1 AND m.Mes = e.Mes
    WHERE e.Ano BETWEEN 2010 AND 2013 AND e.revenue > 0 AND coalesce(m.revenue, 0) * 10 <= e.revenue * 7
)
SELECT Canal, TerritorioKey, min(first_day) AS first_month, max(first_day) AS last_month, count(*)::INT AS month_count,
    sum(lost)::DECIMAL(29, 4) AS shortfall
FROM drops GROUP BY Canal, TerritorioKey, run
