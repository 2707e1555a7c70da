WITH ranked AS (
    SELECT Ano, ProductKey, sum(SalesAmount) AS revenue,
        sum(sum(SalesAmount)) OVER (PARTITION BY Ano ORDER BY sum(SalesAmount) DESC, ProductKey) AS running,
        sum(sum(SalesAmount)) OVER (PARTITION BY Ano) AS whole
    FROM lines WHERE Ano IS NOT NULL AND ProductKey IS NOT NULL GROUP BY Ano, ProductKey
),
classes AS (
    SELECT *, CASE WHEN whole = 0 THEN 'C'
                   WHEN sign(whole) * running * 100 <= abs(whole) * 80 THEN 'A'
                   WHEN sign(whole) * running * 100 <= abs(whole) * 95 THEN 'B' ELSE 'C' END AS class
    FROM ranked
)
SELECT coalesce(t.Ano, f.Ano + 1) AS Ano,
    coalesce(f.class, 'none') AS from_class, coalesce(t.class, 'none') AS to_class,
    count(*) AS product_count, coalesce(sum(f.revenue), 0)::DECIMAL(29, 4) AS previous_revenue,
    coalesce(sum(t.revenue), 0)::DECIMAL(29, 4) AS revenue
FROM classes f FULL JOIN classes t ON t.ProductKey = f.ProductKey AND t.Ano = f.Ano + 1
WHERE coalesce(t.Ano, f.Ano + 1) BETWEEN 2011 AND 2014
GROUP BY ALL
