SELECT ResellerKey, ResellerAlternateKey, ResellerName, TipoNegocio AS BusinessType, NumberEmployees, OrderFrequency,
    ProductLine, AddressLine1, Cidade AS City, Estado AS State, Pais AS Country, PostalCode
FROM resellers
