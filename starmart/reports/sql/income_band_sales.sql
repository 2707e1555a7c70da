SELECT Pais, FaixaRenda, count(DISTINCT CustomerKey) AS customer_count, count(DISTINCT ClienteKey) AS buyer_count,
    count(DISTINCT SalesOrderNumber) AS order_count, coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS revenue,
    coalesce(sum(Lucro), 0)::DECIMAL(29, 4) AS profit, revenue::DOUBLE / nullif(buyer_count, 0) AS revenue_per_buyer
FROM customers LEFT JOIN lines USING (CustomerKey) GROUP BY Pais, FaixaRenda
