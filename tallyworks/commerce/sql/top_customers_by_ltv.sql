-- The twenty buyers, per state, with the highest lifetime value.
SELECT
    customer_unique_id,
    customer_state,
    count(DISTINCT order_id) AS order_count,
    round(sum(payment_value::DECIMAL(38, 9)), 2)::DOUBLE AS lifetime_value
FROM shop_orders JOIN shop_customers USING (customer_id) JOIN order_payments USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
ORDER BY lifetime_value DESC, customer_unique_id, customer_state
LIMIT 20
