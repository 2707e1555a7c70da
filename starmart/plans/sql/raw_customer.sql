SELECT CustomerKey, CustomerAlternateKey, FirstName, LastName, BirthDate, Gender, YearlyIncome, TotalChildren,
    NumberChildrenAtHome, EnglishEducation AS Education, EnglishOccupation AS Occupation, HouseOwnerFlag,
    NumberCarsOwned, DateFirstPurchase, CommuteDistance, City, StateProvinceName AS State,
    EnglishCountryRegionName AS Country, PostalCode, SalesTerritoryKey
FROM customers
