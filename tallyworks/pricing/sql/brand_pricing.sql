-- List and selling prices of the twenty largest brands.
SELECT
    brand,
    count(*) AS product_count,
    round(CAST(avg(retail_price) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_retail_price,
    round(CAST(avg(discounted_price) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_discounted_price
FROM listings
WHERE retail_price IS NOT NULL
GROUP BY brand
HAVING count(brand) >= 30
ORDER BY product_count DESC, brand
LIMIT 20
