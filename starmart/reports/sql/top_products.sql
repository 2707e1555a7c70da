SELECT Rank::INT AS revenue_rank, ProdutoKey, EnglishProductName AS NomeProduto, Categoria, Receita AS revenue,
    Receita_Pct AS share_pct
FROM product_classes LEFT JOIN products ON ProductKey = ProdutoKey
WHERE Rank <= 10 ORDER BY Rank
