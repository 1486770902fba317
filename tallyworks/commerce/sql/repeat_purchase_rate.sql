-- The share of buyers with more than one delivered order.
WITH buyers AS (
    SELECT (count(DISTINCT order_id) > 1)::INTEGER AS came_back
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_unique_id
)
SELECT
    count(*) AS total_customers,
    sum(came_back)::BIGINT AS repeat_customers,
    round(CAST(100 * avg(came_back) AS DECIMAL(38, 9)), 2)::DOUBLE AS repeat_purchase_rate_pct
FROM buyers
