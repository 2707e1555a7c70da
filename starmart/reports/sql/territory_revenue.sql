SELECT *, (100 * revenue)::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS share_pct,
    (100 * revenue)::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY GrupoTerritorio), 0)::DOUBLE AS group_share_pct
FROM (
    SELECT SalesTerritoryGroup AS GrupoTerritorio, SalesTerritoryCountry AS Pais, SalesTerritoryRegion AS Regiao,
        sum(SalesAmount)::DECIMAL(29, 4) AS revenue
    FROM lines LEFT JOIN src_territory USING (SalesTerritoryKey) GROUP BY ALL
)
