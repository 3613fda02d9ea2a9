-- uses: monthly_prices
-- The basket prices that the price model is tested on, with the baseline that it has to beat.
WITH own AS (
    SELECT *, (store_id + product_no + month[6:7]::INT) % 10 = 0 AS is_held_out
    FROM monthly_prices
    JOIN (SELECT ean AS product_id, row_number() OVER (ORDER BY ean) AS product_no FROM basket_items) USING (product_id)
)
SELECT merchant_id, banner_id, store_id, product_id, month, mean_price AS actual_price,
       avg(mean_price) FILTER (NOT is_held_out) OVER (PARTITION BY product_id, month) AS baseline_price
FROM own
QUALIFY is_held_out
