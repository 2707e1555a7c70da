WITH ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS running,
        sum(revenue) OVER (PARTITION BY Canal) AS whole
    FROM (
        SELECT Canal, ClienteKey, sum(SalesAmount)::DECIMAL(29, 4) AS revenue
        FROM lines WHERE ClienteKey IS NOT NULL GROUP BY ALL
    )
    WINDOW best AS (PARTITION BY Canal ORDER BY revenue DESC, ClienteKey)
)
SELECT Canal, ClienteKey, revenue, revenue_rank, (100 * running)::DOUBLE / nullif(whole, 0)::DOUBLE AS cumulative_pct,
    CASE WHEN whole = 0 THEN 'C'
         WHEN sign(whole) * running * 100 <= abs(whole) * 80 THEN 'A'
         WHEN sign(whole) * running * 100 <= abs(whole) * 95 THEN 'B' ELSE 'C' END AS Classe_ABC
FROM ranked
