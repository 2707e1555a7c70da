WITH years AS (SELECT Canal, unnest([2011, 2012, 2013, 2014]) AS Ano FROM channels),
compared AS (
    SELECT y.Canal, y.Ano, ProductKey,
        sum(SalesAmount) FILTER (l.Ano < y.Ano) AS r0, sum(OrderQuantity) FILTER (l.Ano < y.Ano) AS q0,
        sum(SalesAmount) FILTER (l.Ano = y.Ano) AS r1, sum(OrderQuantity) FILTER (l.Ano = y.Ano) AS q1
    FROM years y
    LEFT JOIN lines l ON l.Canal = y.Canal AND l.Ano IN (y.Ano - 1, y.Ano)
        AND ProductKey IS NOT NULL AND OrderQuantity > 0
    GROUP BY y.Canal, y.Ano, ProductKey
)
SELECT Canal, Ano,
    coalesce(sum(r0), 0)::DECIMAL(29, 4) AS previous_revenue,
    coalesce(sum(r1), 0)::DECIMAL(29, 4) AS revenue,
    coalesce(sum(r1) FILTER (r0 IS NULL), 0)::DECIMAL(29, 4) AS new_revenue,
    coalesce(sum(r0) FILTER (r1 IS NULL), 0)::DECIMAL(29, 4) AS lost_revenue,
    coalesce(sum((q1 - q0) * r0::DOUBLE / q0), 0) AS volume_effect,
    coalesce(sum(r1::DOUBLE - q1 * r0::DOUBLE / q0), 0) AS price_effect
FROM compared GROUP BY ALL
