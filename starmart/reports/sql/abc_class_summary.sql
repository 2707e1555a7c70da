SELECT Classe_ABC, count(*) AS Produtos, sum(Receita)::DECIMAL(29, 4) AS Receita_Total,
    avg(Receita_Pct_Acum) AS Pct_Acumulado
FROM product_classes GROUP BY Classe_ABC ORDER BY Classe_ABC
