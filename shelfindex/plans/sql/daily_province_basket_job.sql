-- uses: enrich_daily_prices, store_dimension
WITH own AS (
    SELECT price_date, merchant_id, banner_id, store_id, product_id, cantidad, arg_max(list_price, row_id) AS own_price
    FROM enrich_daily_prices JOIN basket_items ON product_id = ean
    WHERE merchant_id IS NOT NULL AND banner_id IS NOT NULL AND store_id IS NOT NULL AND list_price >= 5
    GROUP BY ALL
), national_means AS (
    SELECT price_date, product_id, cantidad, avg(own_price) AS national_price FROM own GROUP BY ALL
), baskets AS (
    SELECT price_date, merchant_id, banner_id, store_id, sum(cantidad * coalesce(own_price, national_price)) AS total
    FROM (SELECT price_date, merchant_id, banner_id, store_id FROM own GROUP BY ALL HAVING count(*) >= 20)
    JOIN national_means USING (price_date)
    LEFT JOIN own USING (price_date, merchant_id, banner_id, store_id, product_id, cantidad)
    GROUP BY ALL
), means AS (
    SELECT price_date, province, count(*) AS n_stores, avg(total) AS mean_basket
    FROM baskets JOIN store_dimension USING (merchant_id, banner_id, store_id)
    WHERE province IN (SELECT provincia FROM provinces)
    GROUP BY ALL
)
SELECT *, (mean_basket / avg(mean_basket) OVER (PARTITION BY price_date) - 1) * 100 AS vs_mean_pct,
       row_number() OVER (PARTITION BY price_date ORDER BY round(mean_basket, 4), province) AS ranking
FROM means
