SELECT ProductKey AS ProdutoKey, EnglishProductName AS NomeProduto, count(Canal) AS line_count,
    coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS revenue, max(order_day) AS last_sale
FROM src_product LEFT JOIN lines USING (ProductKey)
WHERE Status IS NULL OR Status = 'Current'
GROUP BY ProductKey, EnglishProductName HAVING count(*) FILTER (order_day >= DATE '2014-01-01') = 0
