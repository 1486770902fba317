-- The headline of the supply report.
WITH loaded AS (
    SELECT
        *,
        CASE WHEN shipping_mode NOT IN
            ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN regexp_replace(shipping_mode, '[^\x00-\xFF]', '?', 'g')
        END AS mode
    FROM supply_orders
)
SELECT
    count(*) AS row_count,
    16::BIGINT AS column_count,
    round_even(avg(if(late_delivery_risk = 1, 1000, 0)), 0) / 10 AS late_pct,
    count(DISTINCT [mode]) AS shipping_modes,
    count(DISTINCT [order_customer_id]) AS customer_count
FROM loaded
