-- uses: clean_prices
WITH prices AS (
    SELECT *, strftime(price_date, '%Y-%m') AS month
    FROM clean_prices
    WHERE product_id IN (SELECT ean FROM basket_items)
), grid AS (
    SELECT ean AS product_id, unnest((SELECT list(DISTINCT month) FROM prices)) AS month FROM basket_items
)
SELECT product_id, month, count(DISTINCT price_date) AS n_days,
       count(DISTINCT (merchant_id, banner_id, store_id)) FILTER (price IS NOT NULL) AS n_stores,
       count(price) AS n_prices, min(price_date) AS first_date, max(price_date) AS last_date
FROM grid LEFT JOIN prices USING (product_id, month)
GROUP BY ALL
