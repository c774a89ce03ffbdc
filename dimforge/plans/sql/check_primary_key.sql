-- with: warehouse
SELECT 'none' AS table_name, 'none' AS key_column, 'none' AS key_value, CAST(0 AS BIGINT) AS occurrences
WHERE false
