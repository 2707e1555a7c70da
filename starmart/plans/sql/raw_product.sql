SELECT ProductKey, ProductAlternateKey, EnglishProductName AS ProductName, StandardCost, ListPrice, DaysToManufacture,
    Color, Size, CASE WHEN NOT isnan(Weight) THEN Weight END AS Weight, ProductLine, ModelName,
    EnglishDescription AS ProductDescription, Status, ProductSubcategoryKey,
    EnglishProductSubcategoryName AS SubcategoryName, ProductCategoryKey, EnglishProductCategoryName AS CategoryName
FROM products
