SELECT 'fato_vendas' AS table_name, line_count AS row_count, 25 AS column_count, revenue, profit, net_revenue
FROM line_totals
UNION ALL SELECT table_name, row_count, trusted_columns, NULL, NULL, NULL FROM dimensions
