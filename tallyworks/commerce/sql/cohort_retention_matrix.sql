-- Retention in percent for every cohort and every month index that occurs; halves go to even.
WITH purchases AS (
    SELECT
        customer_unique_id AS person,
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        min(month) OVER (PARTITION BY person) AS cohort_month
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND person IS NOT NULL AND month IS NOT NULL
),
cells AS (
    SELECT
        cohort_month,
        datediff('month', cohort_month, month) AS month_index,
        count(DISTINCT person) AS active_customers
    FROM purchases
    GROUP BY ALL
),
grid AS (
    SELECT
        cohort_month,
        active_customers AS cohort_size,
        unnest((SELECT list(DISTINCT month_index) FROM cells)) AS month_index
    FROM cells
    WHERE cells.month_index = 0
)
SELECT
    cohort_month::VARCHAR AS cohort_month,
    month_index,
    round_even(1000 * active_customers / cohort_size, 0) / 10 AS retention_pct
FROM grid LEFT JOIN cells USING (cohort_month, month_index)
