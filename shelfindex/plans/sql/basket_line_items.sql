-- uses: monthly_prices, national_prices
WITH qualifying AS (
    SELECT merchant_id, banner_id, store_id, month
    FROM monthly_prices JOIN basket_items ON product_id = ean
    GROUP BY ALL
    HAVING count(*) >= 20
), grid AS (
    SELECT *, unnest((SELECT list(ean) FROM basket_items)) AS product_id FROM qualifying
)
SELECT merchant_id, banner_id, store_id, month, product_id, categoria AS category, cantidad AS quantity,
       coalesce(mean_price, national_price) AS price,
       cantidad * coalesce(mean_price, national_price, 0) AS subtotal,
       mean_price IS NULL AS is_imputed
FROM grid
JOIN basket_items ON product_id = ean
LEFT JOIN monthly_prices USING (merchant_id, banner_id, store_id, month, product_id)
LEFT JOIN national_prices USING (month, product_id)
