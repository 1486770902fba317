-- Each month's buyers and revenue, split by whether it is the buyer's first month.
WITH purchases AS (
    SELECT
        customer_unique_id AS person,
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        month > min(month) OVER (PARTITION BY person) AS came_back,
        coalesce(payment_value, 0)::DECIMAL(30, 9) AS paid
    FROM shop_orders
    JOIN shop_customers USING (customer_id)
    LEFT JOIN order_payments USING (order_id)
    WHERE order_status = 'delivered' AND person IS NOT NULL AND month IS NOT NULL
)
SELECT
    month,
    count(DISTINCT person) FILTER (NOT came_back) AS new_customers,
    count(DISTINCT person) FILTER (came_back) AS returning_customers,
    round(sum(if(came_back, 0, paid)), 2)::DOUBLE AS new_revenue,
    round(sum(if(came_back, paid, 0)), 2)::DOUBLE AS returning_revenue,
    round(TRY_CAST(100 * sum(if(came_back, paid, 0)) / sum(paid) AS DECIMAL(38, 9)), 1)::DOUBLE
        AS returning_revenue_pct
FROM purchases
GROUP BY month
ORDER BY month
