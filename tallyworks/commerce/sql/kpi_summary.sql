-- Delivered orders, buyers, revenue and mean order value.
SELECT
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS total_customers,
    round(sum(payment_value::DECIMAL(38, 9)), 2)::DOUBLE AS total_revenue,
    round(CAST(fsum(payment_value) / total_orders AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_order_value
FROM shop_orders JOIN shop_customers USING (customer_id) JOIN order_payments USING (order_id)
WHERE order_status = 'delivered'
