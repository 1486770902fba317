-- The headline of the shop report.
WITH kpis AS (
    SELECT
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_unique_id) AS total_customers,
        round(sum(payment_value::DECIMAL(38, 9)), 2)::DOUBLE AS total_revenue,
        round(CAST(fsum(payment_value) / total_orders AS DECIMAL(38, 9)), 2)::DOUBLE
            AS avg_order_value
    FROM shop_orders JOIN shop_customers USING (customer_id) JOIN order_payments USING (order_id)
    WHERE order_status = 'delivered'
),
buyers AS (
    SELECT (count(DISTINCT order_id) > 1)::INTEGER AS came_back
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_unique_id
),
deliveries AS (
    SELECT
        customer_id,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS taken,
        order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE AS spare,
        if(order_delivered_customer_date > order_estimated_delivery_date, 100, 0) AS late
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
fulfillment AS (
    SELECT
        round(CAST(avg(taken) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_delivery_days,
        round(CAST(avg(spare) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_days_before_estimate,
        round(CAST(avg(late) AS DECIMAL(38, 9)), 2)::DOUBLE AS late_pct
    FROM deliveries
)
SELECT
    kpis.* EXCLUDE (total_customers),
    (SELECT round(CAST(100 * avg(came_back) AS DECIMAL(38, 9)), 2)::DOUBLE FROM buyers)
        AS repeat_purchase_rate_pct,
    fulfillment.*
FROM kpis POSITIONAL JOIN fulfillment
