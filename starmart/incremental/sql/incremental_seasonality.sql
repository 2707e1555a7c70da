SELECT Ano, Trimestre, Canal, sum(SalesAmount)::DECIMAL(29, 4) AS Receita, sum(Lucro)::DECIMAL(29, 4) AS Lucro,
    count(*) AS QtdPedidos, avg(Ticket_Medio) AS TicketMedio, avg(Margem_Pct) AS Margem_Pct,
    count(*) FILTER (LoadedAt >= TIMESTAMP '2014-07-01') AS added_lines
FROM lines WHERE Ano IS NOT NULL GROUP BY Ano, Trimestre, Canal
