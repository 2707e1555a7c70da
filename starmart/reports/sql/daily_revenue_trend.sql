WITH days AS (
    SELECT d.Canal, DateKey AS TempoKey, CalendarYear, coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS revenue
    FROM (SELECT unnest(['Internet', 'Reseller']) AS Canal, DateKey, CalendarYear FROM calendar) d
    LEFT JOIN lines l ON l.Canal = d.Canal AND OrderDateKey = DateKey
    GROUP BY ALL
)
SELECT Canal, TempoKey, revenue,
    (sum(revenue) OVER (PARTITION BY Canal, CalendarYear ORDER BY TempoKey))::DECIMAL(29, 4) AS year_to_date,
    avg(revenue) OVER (PARTITION BY Canal ORDER BY TempoKey ROWS 27 PRECEDING) AS moving_mean
FROM days
