-- How discounts go with the ratings that are numbers. An undefined correlation is null.
WITH catalogue AS (
    SELECT
        100 - 100 * discounted_price / retail_price AS discount,
        CASE WHEN regexp_full_match(product_rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(product_rating AS DOUBLE))
            THEN TRY_CAST(product_rating AS DOUBLE)
        END AS rating
    FROM listings
    WHERE retail_price > 0
)
SELECT
    round(TRY_CAST(corr(rating, discount) AS DECIMAL(38, 9)), 3)::DOUBLE AS discount_vs_rating_corr,
    count(rating) AS rated_product_count
FROM catalogue
