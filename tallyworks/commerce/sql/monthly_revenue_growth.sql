-- Delivered revenue by month. Growth over a month that earned nothing is null.
WITH monthly AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        sum(payment_value::DECIMAL(38, 9))::DOUBLE AS revenue,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS unique_customers
    FROM shop_orders JOIN order_payments USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
),
growing AS (
    SELECT
        *,
        lag(revenue) OVER (ORDER BY month NULLS LAST) AS prev_month_revenue,
        round(TRY_CAST(100 * revenue / prev_month_revenue - 100 AS DECIMAL(38, 9)), 1)::DOUBLE
            AS mom_growth_pct
    FROM monthly
)
SELECT * FROM growing
ORDER BY month NULLS LAST
