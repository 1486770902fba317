-- The 25 products with the heaviest replenishment burden, with their risk quartile.
WITH products AS (
    SELECT
        product_name,
        category_name,
        count(*) AS order_count,
        avg(order_item_quantity) AS quantity,
        avg(days_for_shipping_real) AS lead_time,
        round(CAST(quantity * lead_time AS DECIMAL(38, 9)), 2)::DOUBLE AS burden
    FROM supply_orders
    GROUP BY product_name, category_name
)
SELECT
    product_name,
    category_name,
    order_count,
    round(CAST(quantity AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_order_quantity,
    round(CAST(lead_time AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_lead_time_days,
    burden AS replenishment_burden,
    ntile(4) OVER (ORDER BY burden DESC, product_name, category_name) AS risk_quartile
FROM products
WHERE order_count >= 30
ORDER BY burden DESC, product_name, category_name
LIMIT 25
