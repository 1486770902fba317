-- The headline of the price report.
WITH catalogue AS (
    SELECT
        retail_price,
        if(retail_price > 0, 100 - 100 * discounted_price / retail_price, NULL) AS discount,
        CASE WHEN regexp_full_match(product_rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(product_rating AS DOUBLE))
            THEN TRY_CAST(product_rating AS DOUBLE)
        END AS rating
    FROM listings
)
SELECT
    count(*) AS product_count,
    count(rating) / nullif(count(*), 0) AS rated_share,
    count(rating) FILTER (retail_price > 0) AS rated_product_count,
    round(TRY_CAST(corr(rating, discount) AS DECIMAL(38, 9)), 3)::DOUBLE AS discount_vs_rating_corr
FROM catalogue
