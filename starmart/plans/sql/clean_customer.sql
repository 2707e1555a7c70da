SELECT CustomerKey, CustomerAlternateKey, FirstName, LastName, BirthDate::TIMESTAMP AS BirthDate, Gender, YearlyIncome,
    TotalChildren, NumberChildrenAtHome, EnglishEducation AS Education, EnglishOccupation AS Occupation,
    HouseOwnerFlag, NumberCarsOwned, DateFirstPurchase::TIMESTAMP AS DateFirstPurchase, CommuteDistance,
    Cidade AS City, Estado AS State, Pais AS Country, PostalCode, SalesTerritoryKey,
    full_name AS NomeCompleto, FaixaRenda
FROM customers
