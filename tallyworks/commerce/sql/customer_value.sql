-- One row per known buyer.
SELECT
    customer_unique_id,
    count(DISTINCT order_id) AS order_count,
    order_count > 1 AS is_repeat,
    date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month,
    max(order_purchase_timestamp)::DATE AS last_order_date,
    round(sum(payment_value::DECIMAL(38, 9)), 2)::DOUBLE AS lifetime_value
FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
