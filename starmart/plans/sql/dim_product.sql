SELECT ProductKey AS ProdutoKey, EnglishProductName AS NomeProduto, coalesce(ModelName, EnglishProductName) AS Modelo,
    coalesce(ProductLine, 'N/A') AS LinhaProduto, coalesce(Color, 'N/A') AS Cor, coalesce(Size, 'N/A') AS Tamanho,
    StandardCost AS CustoPadrao, ListPrice AS PrecoLista, Subcategoria, Categoria,
    coalesce(Status, 'Current') AS StatusProduto, MargemPotencial_Pct
FROM products
