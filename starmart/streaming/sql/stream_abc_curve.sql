SELECT ProdutoKey, Receita, Rank, Receita_Pct_Acum, Classe_ABC FROM product_classes
