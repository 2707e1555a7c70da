SELECT ResellerKey, ResellerAlternateKey, ResellerName, BusinessType, NumberEmployees, OrderFrequency, ProductLine,
    AddressLine1, City, StateProvinceName AS State, EnglishCountryRegionName AS Country, PostalCode
FROM resellers
