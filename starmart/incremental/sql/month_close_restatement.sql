WITH versions AS (
    SELECT DISTINCT Canal, SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, LoadedAt, Ano, Mes, SalesAmount,
        date_trunc('month', order_day) + INTERVAL 1 MONTH AS closes_at
    FROM lines
),
judged AS (
    SELECT v.*, count(b.LoadedAt) = 0 AS is_final,
        count(*) FILTER (b.LoadedAt < v.closes_at) = 0 AND bool_and(v.LoadedAt < v.closes_at) AS is_closed
    FROM versions v
    LEFT JOIN versions b ON b.Canal = v.Canal AND b.SalesOrderNumber = v.SalesOrderNumber
        AND b.SalesOrderLineNumber = v.SalesOrderLineNumber
        AND (b.RevisionNumber, b.LoadedAt) > (v.RevisionNumber, v.LoadedAt)
    GROUP BY ALL
)
SELECT Canal, Ano, Mes, count(*) FILTER (is_closed) AS closed_lines, count(*) FILTER (is_final) AS final_lines,
    coalesce(sum(SalesAmount) FILTER (is_closed), 0)::DECIMAL(29, 4) AS closed_revenue,
    coalesce(sum(SalesAmount) FILTER (is_final), 0)::DECIMAL(29, 4) AS final_revenue,
    (final_revenue - closed_revenue)::DECIMAL(29, 4) AS restated_revenue
FROM judged WHERE Ano IS NOT NULL AND (is_closed OR is_final) GROUP BY Canal, Ano, Mes
