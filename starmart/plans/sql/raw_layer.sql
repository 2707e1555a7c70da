SELECT table_name, 'ok' AS status, row_count, column_count, revenue FROM raw_facts
UNION ALL SELECT table_name, 'ok', row_count, raw_columns, NULL FROM dimensions
