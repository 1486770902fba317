-- The 200 most delayed late lines in Trail Gear.
SELECT * FROM (
    SELECT
        order_id,
        category_name AS category,
        order_region AS region,
        shipping_mode,
        days_for_shipping_real AS days_actual,
        days_for_shipment_scheduled AS days_scheduled,
        late_delivery_risk,
        sales_amount AS sales
    FROM supply_orders
)
WHERE late_delivery_risk = 1 AND category = 'Trail Gear'
ORDER BY days_actual - days_scheduled DESC, COLUMNS(*)
LIMIT 200
