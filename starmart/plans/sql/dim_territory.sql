SELECT SalesTerritoryKey AS TerritorioKey, SalesTerritoryRegion AS Regiao, SalesTerritoryCountry AS Pais,
    SalesTerritoryGroup AS GrupoTerritorio
FROM src_territory
