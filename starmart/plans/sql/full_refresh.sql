SELECT 'raw' AS layer, table_name, row_count, revenue FROM raw_facts
UNION ALL SELECT unnest(['raw', 'trusted']), table_name, row_count, NULL FROM dimensions
UNION ALL SELECT 'trusted', 'fato_vendas', line_count, revenue FROM line_totals
UNION ALL
SELECT 'refined', table_name, row_count,
    CASE table_name
        WHEN 'fato_vendas' THEN (SELECT revenue FROM line_totals)
        WHEN 'analytics_curva_abc' THEN (SELECT coalesce(sum(Receita), 0)::DECIMAL(29, 4) FROM product_classes)
    END
FROM star_tables
