-- uses: monthly_prices
SELECT merchant_id, banner_id, store_id, product_id, month, mean_price,
       lag(month) OVER history AS previous_month,
       CASE WHEN abs(mean_price - lag(mean_price) OVER history) < 0.0001 THEN 0
            ELSE (mean_price / lag(mean_price) OVER history - 1) * 100 END AS change_pct
FROM monthly_prices
WINDOW history AS (PARTITION BY merchant_id, banner_id, store_id, product_id ORDER BY month)
