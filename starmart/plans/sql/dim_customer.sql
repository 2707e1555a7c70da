SELECT CustomerKey AS ClienteKey, full_name AS NomeCliente, Gender AS Genero, BirthDate::VARCHAR AS DataNascimento,
    EnglishEducation AS Escolaridade, EnglishOccupation AS Ocupacao, YearlyIncome AS RendaAnual, FaixaRenda,
    NumberCarsOwned AS QtdCarros, HouseOwnerFlag AS ProprietarioImovel, Cidade, Estado, Pais, PostalCode AS CEP,
    SalesTerritoryKey AS TerritorioKey, DateFirstPurchase::VARCHAR AS DataPrimeiraCompra
FROM customers
