-- Type and null count of every column of the four single-table subjects.
WITH filled AS (
    SELECT 'restaurants' AS table_name, (SELECT count(*) FROM restaurants) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM restaurants) ON COLUMNS(*))
    JOIN (DESCRIBE restaurants) ON name = column_name
    UNION ALL
    SELECT 'listings' AS table_name, (SELECT count(*) FROM listings) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM listings) ON COLUMNS(*))
    JOIN (DESCRIBE listings) ON name = column_name
    UNION ALL
    SELECT 'supply_orders' AS table_name, (SELECT count(*) FROM supply_orders) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM supply_orders) ON COLUMNS(*))
    JOIN (DESCRIBE supply_orders) ON name = column_name
    UNION ALL
    SELECT 'players' AS table_name, (SELECT count(*) FROM players) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM players) ON COLUMNS(*))
    JOIN (DESCRIBE players) ON name = column_name
)
SELECT
    table_name,
    column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    row_count,
    value AS non_null_count,
    row_count - value AS null_count
FROM filled
