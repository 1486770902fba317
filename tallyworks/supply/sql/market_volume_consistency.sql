-- How much each market's lines per month swing, counting all of the ledger's months.
WITH lines AS (
    SELECT
        market,
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
            THEN try_strptime(order_date, '%m/%d/%Y %H:%M')::DATE
        END AS order_day,
        12 * year(order_day) + month(order_day) AS month_number
    FROM supply_orders
),
calendar AS (
    SELECT
        market,
        unnest((SELECT generate_series(min(month_number), max(month_number)) FROM lines))
            AS month_number
    FROM lines
    WHERE order_day IS NOT NULL
    GROUP BY market
),
monthly AS (
    SELECT calendar.market, count(order_day) AS volume
    FROM calendar LEFT JOIN lines
        ON calendar.market IS NOT DISTINCT FROM lines.market
        AND calendar.month_number = lines.month_number
    GROUP BY calendar.market, calendar.month_number
)
SELECT
    market,
    count(*) AS months,
    round(CAST(avg(volume) AS DECIMAL(38, 9)), 1)::DOUBLE AS avg_monthly_orders,
    round(CAST(100 * stddev_pop(volume) / avg(volume) AS DECIMAL(38, 9)), 1)::DOUBLE
        AS variation_pct
FROM monthly
GROUP BY market
ORDER BY variation_pct, market
