WITH months AS (
    SELECT Canal, Ano, Mes, sum(SalesAmount)::DECIMAL(29, 4) AS revenue
    FROM (SELECT unnest([Canal, 'Total']) AS Canal, Ano, Mes, SalesAmount FROM lines WHERE Ano IS NOT NULL)
    GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue,
    (100 * (m.revenue - p.revenue))::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth_pct
FROM months m LEFT JOIN months p ON p.Canal = m.Canal AND p.Ano * 12 + p.Mes + 1 = m.Ano * 12 + m.Mes
