WITH first_arrivals AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (
        PARTITION BY Canal, SalesOrderNumber, SalesOrderLineNumber ORDER BY LoadedAt, RevisionNumber
    ) = 1 AND order_day <> DATE '1900-01-01'
)
SELECT Canal, waited_days, count(*) FILTER (arrived) AS arrived_lines,
    coalesce(sum(SalesAmount) FILTER (arrived), 0)::DECIMAL(29, 4) AS arrived_revenue,
    100 * arrived_lines / count(*) AS lines_pct,
    (100 * arrived_revenue)::DOUBLE / nullif(sum(SalesAmount), 0)::DOUBLE AS revenue_pct
FROM (
    SELECT *, LoadedAt::DATE - order_day <= waited_days AS arrived
    FROM (SELECT *, unnest([0, 1, 3, 7, 14, 30, 60, 90, 180]) AS waited_days FROM first_arrivals)
)
GROUP BY Canal, waited_days
