-- Orders, revenue and instalments per payment type.
SELECT
    payment_type,
    count(DISTINCT order_id) AS order_count,
    round(sum(payment_value::DECIMAL(38, 9)), 2)::DOUBLE AS total_revenue,
    round(CAST(avg(payment_installments) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_installments
FROM order_payments
GROUP BY ALL
ORDER BY total_revenue DESC, payment_type
