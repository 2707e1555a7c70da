SELECT ProductKey, ProductAlternateKey, EnglishProductName AS ProductName, StandardCost, ListPrice, DaysToManufacture,
    coalesce(Color, 'N/A') AS Color, coalesce(Size, 'N/A') AS Size,
    CASE WHEN NOT isnan(Weight) THEN Weight END AS Weight, coalesce(ProductLine, 'N/A') AS ProductLine,
    coalesce(ModelName, EnglishProductName) AS ModelName, EnglishDescription AS ProductDescription,
    coalesce(Status, 'Current') AS Status, ProductSubcategoryKey, Subcategoria AS SubcategoryName,
    ProductCategoryKey, Categoria AS CategoryName, MargemPotencial_Pct AS Margem_Potencial_Pct
FROM products
