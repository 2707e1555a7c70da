SELECT ProdutoKey, Receita, Receita_Pct, Receita_Pct_Acum, Classe_ABC, Rank,
    EnglishProductName AS NomeProduto, Categoria, Subcategoria
FROM product_classes LEFT JOIN products ON ProductKey = ProdutoKey
