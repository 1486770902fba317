-- The catalogue in four price tiers.
WITH tiers(price_tier, lowest, beyond) AS (
    VALUES
        ('1. Budget (<500)', '-inf'::DOUBLE, 500),
        ('2. Mid (500-2000)', 500, 2000),
        ('3. Premium (2000-10000)', 2000, 10000),
        ('4. Luxury (10000+)', 10000, 'inf'::DOUBLE)
),
catalogue AS (
    SELECT *, if(retail_price > 0, 100 - 100 * discounted_price / retail_price, NULL) AS discount
    FROM listings
    WHERE discounted_price IS NOT NULL
)
SELECT
    price_tier,
    count(*) AS product_count,
    round(CAST(avg(retail_price) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_retail_price,
    round(CAST(avg(discount) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_discount_pct
FROM catalogue JOIN tiers ON retail_price >= lowest AND retail_price < beyond
GROUP BY price_tier
ORDER BY price_tier
