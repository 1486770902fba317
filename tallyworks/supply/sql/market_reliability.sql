-- On-time share, profit ratio and reach of each market.
SELECT
    market,
    count(*) AS total_orders,
    round(CAST(avg(if(late_delivery_risk = 1, 0, 100)) AS DECIMAL(38, 9)), 1)::DOUBLE
        AS on_time_pct,
    round(CAST(avg(order_item_profit_ratio) AS DECIMAL(38, 9)), 3)::DOUBLE AS avg_profit_ratio,
    count(DISTINCT order_region) AS regions_served
FROM supply_orders
GROUP BY market
ORDER BY on_time_pct DESC, market
