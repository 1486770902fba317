-- Late share of each region and shipping mode with at least fifty lines.
SELECT
    order_region AS region,
    shipping_mode,
    count(*) AS total_orders,
    round(CAST(avg(if(late_delivery_risk = 1, 100, 0)) AS DECIMAL(38, 9)), 1)::DOUBLE AS late_pct
FROM supply_orders
GROUP BY order_region, shipping_mode
HAVING total_orders >= 50
ORDER BY late_pct DESC, order_region, shipping_mode
