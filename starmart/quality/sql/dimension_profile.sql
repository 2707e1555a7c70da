SELECT 'dim_tempo' AS table_name, count(*) AS row_count,
    min(CalendarYear) AS first_year, max(CalendarYear) AS last_year,
    NULL::BIGINT AS category_count, NULL::BIGINT AS country_count
FROM calendar
UNION ALL SELECT 'dim_produto', count(*), NULL, NULL, count(DISTINCT Categoria), NULL FROM products
UNION ALL SELECT 'dim_cliente', count(*), NULL, NULL, NULL, count(DISTINCT Pais) FROM customers
UNION ALL SELECT 'dim_revendedor', count(*), NULL, NULL, NULL, NULL FROM resellers
UNION ALL SELECT 'dim_territorio', count(*), NULL, NULL, NULL, NULL FROM src_territory
UNION ALL SELECT 'dim_canal', 2, NULL, NULL, NULL, NULL
