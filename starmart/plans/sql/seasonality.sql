SELECT Ano, Trimestre, Canal,
    round_even((sum(SalesAmount) * 100)::DOUBLE, 0) / 100 AS Receita,
    round_even((sum(Lucro) * 100)::DOUBLE, 0) / 100 AS Lucro,
    count(*) AS QtdPedidos,
    round_even(avg(Ticket_Medio) * 100, 0) / 100 AS TicketMedio,
    round_even(avg(Margem_Pct) * 100, 0) / 100 AS Margem_Pct,
    Ano || ' Q' || Trimestre AS Periodo
FROM lines WHERE Ano IS NOT NULL GROUP BY Ano, Trimestre, Canal
