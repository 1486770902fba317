-- Mean delivery time, margin against the estimate, and late share.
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
    round(CAST(avg(taken) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_delivery_days,
    round(CAST(avg(spare) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_days_before_estimate,
    round(CAST(avg(late) AS DECIMAL(38, 9)), 2)::DOUBLE AS late_pct
FROM deliveries
