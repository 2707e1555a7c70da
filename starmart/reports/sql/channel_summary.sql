SELECT CanalKey::BIGINT AS CanalKey, Canal, ModeloVenda, Descricao, Margem_Perfil,
    round_even((sum(SalesAmount) * 100)::DOUBLE, 0) / 100 AS Receita,
    round_even((sum(Lucro) * 100)::DOUBLE, 0) / 100 AS Lucro,
    round_even(avg(Margem_Pct) * 100, 0) / 100 AS Margem_Pct
FROM lines JOIN (VALUES
    (1, 'Internet', 'B2C', 'Venda direta ao consumidor via canal digital', 'Alta margem / Menor volume'),
    (2, 'Reseller', 'B2B', 'Venda por revendedor autorizado (atacado/distribuição)', 'Baixa margem / Alto volume')
) attributes(CanalKey, Canal, ModeloVenda, Descricao, Margem_Perfil) USING (Canal)
GROUP BY ALL
