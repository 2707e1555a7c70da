WITH filled AS (
    SELECT 'src_internet_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_internet_sales
    UNION ALL BY NAME
    SELECT 'src_reseller_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_reseller_sales
    UNION ALL BY NAME
    SELECT 'src_product' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(Weight), NULL, Weight) AS Weight) FROM src_product)
    UNION ALL BY NAME
    SELECT 'src_promotion' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(DiscountPct), NULL, DiscountPct) AS DiscountPct) FROM src_promotion)
    UNION ALL BY NAME
    SELECT 'src_subcategory' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_subcategory
    UNION ALL BY NAME SELECT 'src_category' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_category
    UNION ALL BY NAME SELECT 'src_customer' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_customer
    UNION ALL BY NAME SELECT 'src_reseller' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_reseller
    UNION ALL BY NAME SELECT 'src_geography' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_geography
    UNION ALL BY NAME SELECT 'src_territory' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_territory
    UNION ALL BY NAME SELECT 'src_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM src_date
)
SELECT table_name, column_name, row_count - cells AS null_count, row_count,
    100::DOUBLE * (row_count - cells) / row_count AS null_pct
FROM filled UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
WHERE cells < row_count
