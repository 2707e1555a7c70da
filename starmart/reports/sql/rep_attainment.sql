WITH actual AS (
    SELECT EmployeeKey, Ano, Trimestre, sum(SalesAmount) AS sold, count(DISTINCT ResellerKey) AS served
    FROM lines WHERE Ano IS NOT NULL AND EmployeeKey IS NOT NULL GROUP BY ALL
),
planned AS (
    SELECT EmployeeKey, Ano, (Mes + 2) // 3 AS Trimestre, sum(TargetAmount)::DECIMAL(29, 4) AS target_revenue
    FROM targets WHERE Canal = 'Reseller' AND EmployeeKey IS NOT NULL GROUP BY ALL
)
SELECT EmployeeKey, Ano, Trimestre, coalesce(sold, 0)::DECIMAL(29, 4) AS revenue, coalesce(served, 0) AS reseller_count,
    target_revenue, (100 * revenue)::DOUBLE / nullif(target_revenue, 0)::DOUBLE AS attainment_pct
FROM actual FULL JOIN planned USING (EmployeeKey, Ano, Trimestre)
