-- How often each shipping mode's late flag contradicts its day counts.
WITH lines AS (
    SELECT
        shipping_mode,
        late_delivery_risk IS NOT DISTINCT FROM 1 AS flagged,
        days_for_shipping_real - days_for_shipment_scheduled AS delay
    FROM supply_orders
)
SELECT
    shipping_mode,
    count(delay) AS checked_orders,
    count(*) FILTER (flagged AND delay <= 0) AS flagged_but_on_time,
    count(*) FILTER (NOT flagged AND delay > 0) AS late_but_unflagged,
    round(CAST(100 * avg((flagged <> (delay > 0))::INTEGER) AS DECIMAL(38, 9)), 2)::DOUBLE
        AS contradicted_pct
FROM lines
GROUP BY shipping_mode
ORDER BY contradicted_pct DESC, shipping_mode
