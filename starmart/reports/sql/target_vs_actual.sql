WITH actual AS (SELECT Canal, Ano, Mes, sum(SalesAmount) AS sold FROM lines WHERE Ano IS NOT NULL GROUP BY ALL),
planned AS (SELECT Canal, Ano, Mes, sum(TargetAmount)::DECIMAL(29, 4) AS target_revenue FROM targets GROUP BY ALL)
SELECT Canal, Ano, Mes, coalesce(sold, 0)::DECIMAL(29, 4) AS revenue, target_revenue,
    (revenue - target_revenue)::DECIMAL(29, 4) AS gap,
    (100 * revenue)::DOUBLE / nullif(target_revenue, 0)::DOUBLE AS attainment_pct
FROM actual FULL JOIN planned USING (Canal, Ano, Mes)
