-- The late share of all lines, with halves going to even, and the number of modes.
SELECT
    round_even(avg(if(late_delivery_risk = 1, 1000, 0)), 0) / 10 AS late_pct,
    count(DISTINCT [shipping_mode]) AS shipping_modes
FROM supply_orders
