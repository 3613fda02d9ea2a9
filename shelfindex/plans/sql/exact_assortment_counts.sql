-- uses: unpivot_prices, excluded_merchants
WITH prices AS (
    SELECT *, strftime(price_date, '%Y-%m') AS month
    FROM unpivot_prices ANTI JOIN excluded_merchants USING (merchant_id)
    WHERE merchant_id IS NOT NULL AND banner_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT coalesce(month, 'all') AS month, coalesce(merchant_id, -1) AS merchant_id, count(*) AS n_prices,
       count(DISTINCT product_id) AS products,
       count(DISTINCT (merchant_id, banner_id, store_id)) AS stores,
       count(DISTINCT (merchant_id, banner_id, store_id, product_id)) AS listings
FROM prices
GROUP BY CUBE (prices.month, prices.merchant_id)
HAVING count(*) > 0
