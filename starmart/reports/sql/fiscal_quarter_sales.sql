WITH quarters AS (
    SELECT Canal, FiscalYear, FiscalQuarter, count(*) AS line_count,
        sum(SalesAmount)::DECIMAL(29, 4) AS revenue, sum(Lucro)::DECIMAL(29, 4) AS profit
    FROM lines JOIN src_date ON DateKey = OrderDateKey
    WHERE FiscalYear IS NOT NULL AND FiscalQuarter IS NOT NULL GROUP BY ALL
)
SELECT q.*,
    (SELECT sum(revenue) FROM quarters
     WHERE Canal = q.Canal AND FiscalYear = q.FiscalYear AND FiscalQuarter <= q.FiscalQuarter
    )::DECIMAL(29, 4) AS year_to_date,
    p.revenue AS previous_revenue,
    (100 * (q.revenue - p.revenue))::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth_pct
FROM quarters q
LEFT JOIN quarters p ON p.Canal = q.Canal AND p.FiscalQuarter = q.FiscalQuarter AND p.FiscalYear = q.FiscalYear - 1
