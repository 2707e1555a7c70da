SELECT Classe_ABC, count(*) AS Produtos, 100 * count(*) / sum(count(*)) OVER () AS product_share_pct,
    round_even((sum(Receita) * 100)::DOUBLE, 0) / 100 AS Receita,
    round_even((sum(Receita) * 10000)::DOUBLE / nullif(any_value(whole), 0)::DOUBLE, 0) / 100 AS Pct_Receita
FROM product_classes GROUP BY Classe_ABC
