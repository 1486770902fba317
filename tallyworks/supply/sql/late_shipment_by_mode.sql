-- Late share and mean delay of each shipping mode.
SELECT
    shipping_mode,
    count(*) AS total_orders,
    count(*) FILTER (late_delivery_risk = 1) AS late_orders,
    round(CAST(100 * late_orders / total_orders AS DECIMAL(38, 9)), 1)::DOUBLE AS late_pct,
    round(CAST(avg(delay) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_delay_days
FROM (SELECT *, days_for_shipping_real - days_for_shipment_scheduled AS delay FROM supply_orders)
GROUP BY shipping_mode
ORDER BY late_pct DESC, shipping_mode
