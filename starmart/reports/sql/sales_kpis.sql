SELECT count(*) AS line_count, coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS Receita,
    coalesce(sum(Lucro), 0)::DECIMAL(29, 4) AS Lucro, avg(Margem_Pct) AS Margem_Pct, avg(Ticket_Medio) AS TicketMedio
FROM lines
