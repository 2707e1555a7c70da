SELECT table_name, row_count, column_count, revenue, profit
FROM star_tables LEFT JOIN line_totals ON table_name = 'fato_vendas'
