-- Every customer's exact quartile scores and segment. Segments begin at 4, 7 and 10.
WITH lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
            THEN try_strptime(order_date, '%m/%d/%Y %H:%M')::DATE
        END AS order_day
    FROM supply_orders
),
customers AS (
    SELECT
        order_customer_id AS customer_id,
        max(order_day) AS last_order_date,
        count(DISTINCT order_day) AS frequency,
        round(sum(order_item_total::DECIMAL(38, 9)), 2)::DOUBLE AS monetary
    FROM lines
    GROUP BY order_customer_id
),
segmented AS (
    SELECT
        customer_id,
        max(last_order_date) OVER () - last_order_date AS recency_days,
        frequency,
        monetary,
        ntile(4) OVER (ORDER BY last_order_date, customer_id) AS recency_score,
        ntile(4) OVER (ORDER BY frequency, customer_id) AS frequency_score,
        ntile(4) OVER (ORDER BY monetary, customer_id) AS monetary_score,
        recency_score + frequency_score + monetary_score AS rfm_score,
        ['Lost', 'At Risk', 'Loyal', 'Champions'][(rfm_score + 2) // 3] AS segment
    FROM customers
)
SELECT * FROM segmented
ORDER BY rfm_score DESC, customer_id
