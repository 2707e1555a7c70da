WITH arrived AS (
    SELECT *, sum(SalesAmount) OVER (PARTITION BY Canal, Ano, Mes ORDER BY LoadedAt) AS so_far
    FROM lines WHERE Ano IS NOT NULL
),
planned AS (SELECT Canal, Ano, Mes, sum(TargetAmount)::DECIMAL(29, 4) AS target_revenue FROM targets GROUP BY ALL)
SELECT Canal, Ano, Mes, sum(SalesAmount)::DECIMAL(29, 4) AS revenue, target_revenue,
    min(LoadedAt) FILTER (so_far >= target_revenue) AS reached_at
FROM arrived LEFT JOIN planned USING (Canal, Ano, Mes) GROUP BY Canal, Ano, Mes, target_revenue
