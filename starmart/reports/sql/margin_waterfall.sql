SELECT Canal, Ano,
    sum(if(SalesAmount >= 0, SalesAmount + DiscountAmount, 0))::DECIMAL(29, 4) AS gross_sales,
    sum(if(SalesAmount >= 0, DiscountAmount, 0))::DECIMAL(29, 4) AS discount,
    sum(greatest(-SalesAmount, 0))::DECIMAL(29, 4) AS refunds,
    (gross_sales - discount - refunds)::DECIMAL(29, 4) AS revenue,
    sum(TotalProductCost)::DECIMAL(29, 4) AS cost, sum(Lucro)::DECIMAL(29, 4) AS profit,
    sum(TaxAmt)::DECIMAL(29, 4) AS tax, sum(Freight)::DECIMAL(29, 4) AS freight,
    sum(Receita_Liquida - TotalProductCost)::DECIMAL(29, 4) AS contribution,
    (100 * contribution)::DOUBLE / nullif(gross_sales, 0)::DOUBLE AS contribution_pct
FROM lines GROUP BY Canal, Ano
