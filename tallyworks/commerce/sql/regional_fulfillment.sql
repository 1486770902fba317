-- Delivery time and late share in each state with at least thirty deliveries.
WITH deliveries AS (
    SELECT
        customer_id,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS taken,
        order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE AS spare,
        if(order_delivered_customer_date > order_estimated_delivery_date, 100, 0) AS late
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT
    customer_state AS state,
    count(*) AS order_count,
    round(CAST(avg(taken) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_delivery_days,
    round(CAST(avg(late) AS DECIMAL(38, 9)), 2)::DOUBLE AS late_pct
FROM deliveries JOIN shop_customers USING (customer_id)
GROUP BY ALL
HAVING order_count >= 30
ORDER BY late_pct DESC, state
