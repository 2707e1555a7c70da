-- The tables that the SQL definitions of the queries have in common.
WITH deliveries AS (
    SELECT *, CASE WHEN length(OrderDateKey::VARCHAR) = 8 AND OrderDateKey > 0
                   THEN try_strptime(OrderDateKey::VARCHAR, '%Y%m%d')::DATE END AS order_day
    FROM (
        SELECT 'Internet' AS Canal, CustomerKey AS ClienteKey, * FROM src_internet_sales
        UNION ALL BY NAME
        SELECT 'Reseller' AS Canal, ResellerKey AS ClienteKey, * FROM src_reseller_sales
    )
),
lines AS (
    SELECT *,
        (SalesAmount - TotalProductCost)::DECIMAL(19, 4) AS Lucro,
        CASE WHEN SalesAmount > 0 THEN (SalesAmount - TotalProductCost)::DOUBLE / SalesAmount::DOUBLE * 100
             ELSE 0 END AS Margem_Pct,
        CASE WHEN OrderQuantity > 0 THEN SalesAmount::DOUBLE / OrderQuantity ELSE 0 END AS Ticket_Medio,
        (SalesAmount - TaxAmt - Freight)::DECIMAL(19, 4) AS Receita_Liquida,
        year(order_day)::INT AS Ano, month(order_day)::INT AS Mes, quarter(order_day)::INT AS Trimestre
    FROM (
        SELECT * REPLACE (
            coalesce(OrderQuantity, 0) AS OrderQuantity, coalesce(UnitPrice, 0) AS UnitPrice,
            coalesce(DiscountAmount, 0) AS DiscountAmount, coalesce(ProductStandardCost, 0) AS ProductStandardCost,
            coalesce(TotalProductCost, 0) AS TotalProductCost, coalesce(SalesAmount, 0) AS SalesAmount,
            coalesce(TaxAmt, 0) AS TaxAmt, coalesce(Freight, 0) AS Freight, order_day AS OrderDate)
        FROM deliveries
    )
),
current_lines AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (
        PARTITION BY Canal, SalesOrderNumber, SalesOrderLineNumber ORDER BY RevisionNumber DESC, LoadedAt DESC) = 1
),
channels AS (SELECT unnest(['Internet', 'Reseller']) AS Canal),
products AS (
    SELECT p.* EXCLUDE (ProductSubcategoryKey), s.ProductSubcategoryKey, s.EnglishProductSubcategoryName, c.*,
        coalesce(s.EnglishProductSubcategoryName, 'Sem Subcategoria') AS Subcategoria,
        coalesce(c.EnglishProductCategoryName, 'Sem Categoria') AS Categoria,
        CASE WHEN ListPrice > 0 THEN (ListPrice - StandardCost)::DOUBLE / ListPrice::DOUBLE * 100
             ELSE 0 END AS MargemPotencial_Pct
    FROM src_product p
    LEFT JOIN src_subcategory s ON s.ProductSubcategoryKey = p.ProductSubcategoryKey
    LEFT JOIN src_category c ON c.ProductCategoryKey = s.ProductCategoryKey
),
customers AS (
    SELECT *,
        regexp_replace(FirstName, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') || ' '
            || regexp_replace(LastName, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS full_name,
        CASE WHEN YearlyIncome >= 100000 THEN 'Premium' WHEN YearlyIncome >= 60000 THEN 'Alta'
             WHEN YearlyIncome >= 30000 THEN 'Média' WHEN YearlyIncome >= 0 THEN 'Baixa' END AS FaixaRenda,
        coalesce(City, 'Desconhecida') AS Cidade,
        coalesce(StateProvinceName, 'Desconhecido') AS Estado,
        coalesce(EnglishCountryRegionName, 'Desconhecido') AS Pais
    FROM src_customer LEFT JOIN src_geography USING (GeographyKey)
),
resellers AS (
    SELECT *,
        coalesce(BusinessType, 'Outros') AS TipoNegocio,
        coalesce(City, 'Desconhecida') AS Cidade,
        coalesce(StateProvinceName, 'Desconhecido') AS Estado,
        coalesce(EnglishCountryRegionName, 'Desconhecido') AS Pais
    FROM src_reseller LEFT JOIN src_geography USING (GeographyKey)
),
calendar AS (
    SELECT *,
        CalendarYear || '-' || printf('%02d', MonthNumberOfYear) AS AnoMes,
        CalendarYear || ' Q' || CalendarQuarter AS AnoTrimestre,
        CASE WHEN CalendarQuarter = 4 THEN 1 ELSE 0 END AS Flag_Q4
    FROM src_date WHERE CalendarYear BETWEEN 2010 AND 2014
),
targets AS (
    SELECT Channel AS Canal, EmployeeKey, CalendarYear AS Ano, MonthNumberOfYear AS Mes, TargetAmount
    FROM src_sales_target
    WHERE Channel IN ('Internet', 'Reseller') AND CalendarYear IS NOT NULL AND MonthNumberOfYear BETWEEN 1 AND 12
        AND TargetAmount IS NOT NULL
),
product_classes AS (
    SELECT *,
        (100 * Receita)::DOUBLE / nullif(whole, 0)::DOUBLE AS Receita_Pct,
        (100 * running)::DOUBLE / nullif(whole, 0)::DOUBLE AS Receita_Pct_Acum,
        CASE WHEN whole = 0 THEN 'C'
             WHEN sign(whole) * running * 100 <= abs(whole) * 80 THEN 'A'
             WHEN sign(whole) * running * 100 <= abs(whole) * 95 THEN 'B' ELSE 'C' END AS Classe_ABC
    FROM (
        SELECT *, row_number() OVER best AS Rank, sum(Receita) OVER best AS running, sum(Receita) OVER () AS whole
        FROM (
            SELECT ProductKey AS ProdutoKey, sum(SalesAmount)::DECIMAL(29, 4) AS Receita
            FROM lines WHERE ProductKey IS NOT NULL GROUP BY ALL
        )
        WINDOW best AS (ORDER BY Receita DESC, ProdutoKey)
    )
),
order_contents AS (SELECT DISTINCT Canal, SalesOrderNumber, ProductKey FROM lines WHERE ProductKey IS NOT NULL),
line_totals AS (
    SELECT count(*) AS line_count,
        coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) AS revenue,
        coalesce(sum(Lucro), 0)::DECIMAL(29, 4) AS profit,
        coalesce(sum(Receita_Liquida), 0)::DECIMAL(29, 4) AS net_revenue
    FROM lines
),
raw_facts(table_name, column_count, row_count, revenue) AS (
    SELECT 'fact_internet_sales', 16, count(*), coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) FROM src_internet_sales
    UNION ALL
    SELECT 'fact_reseller_sales', 17, count(*), coalesce(sum(SalesAmount), 0)::DECIMAL(29, 4) FROM src_reseller_sales
),
dimensions(table_name, star_name, raw_columns, trusted_columns, star_columns, row_count) AS (
    SELECT 'dim_product', 'dim_produto', 17, 18, 12, count(*) FROM src_product
    UNION ALL SELECT 'dim_customer', 'dim_cliente', 20, 22, 16, count(*) FROM src_customer
    UNION ALL SELECT 'dim_reseller', 'dim_revendedor', 12, 12, 9, count(*) FROM src_reseller
    UNION ALL SELECT 'dim_territory', 'dim_territorio', 5, 5, 4, count(*) FROM src_territory
    UNION ALL SELECT 'dim_date', 'dim_tempo', 15, 18, 13, count(*) FROM calendar
    UNION ALL SELECT 'dim_promotion', NULL, 10, 10, NULL, count(*) FROM src_promotion
),
star_tables(table_name, row_count, column_count) AS (
    SELECT star_name, row_count, star_columns FROM dimensions WHERE star_name IS NOT NULL
    UNION ALL SELECT 'dim_canal', 2, 5
    UNION ALL SELECT 'fato_vendas', count(*), 26 FROM lines
    UNION ALL SELECT 'analytics_curva_abc', count(DISTINCT ProductKey), 9 FROM lines
    UNION ALL SELECT 'analytics_sazonalidade', count(DISTINCT (Ano, Trimestre, Canal)), 9
        FROM lines WHERE Ano IS NOT NULL
)
