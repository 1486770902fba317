-- Late share as a table of regions by the four shipping modes.
WITH cells AS (
    SELECT
        order_region,
        shipping_mode,
        round(CAST(avg(if(late_delivery_risk = 1, 100, 0)) AS DECIMAL(38, 9)), 1)::DOUBLE AS pct
    FROM supply_orders
    WHERE shipping_mode IN ('Courier', 'Economy', 'Express', 'Priority')
    GROUP BY order_region, shipping_mode
    HAVING count(*) >= 50
)
SELECT
    order_region AS region,
    max(pct) FILTER (shipping_mode = 'Courier') AS courier,
    max(pct) FILTER (shipping_mode = 'Economy') AS economy,
    max(pct) FILTER (shipping_mode = 'Express') AS express,
    max(pct) FILTER (shipping_mode = 'Priority') AS priority
FROM cells
GROUP BY order_region
ORDER BY order_region
