-- uses: clean_prices, store_dimension, population_weights
WITH own AS (
    SELECT price_date, merchant_id, banner_id, store_id, product_id, cantidad, avg(price) AS own_price
    FROM clean_prices JOIN basket_items ON product_id = ean
    GROUP BY ALL
), national_means AS (
    SELECT price_date, product_id, cantidad, avg(own_price) AS national_price FROM own GROUP BY ALL
), baskets AS (
    SELECT price_date, merchant_id, banner_id, store_id, sum(cantidad * coalesce(own_price, national_price)) AS total
    FROM (SELECT price_date, merchant_id, banner_id, store_id FROM own GROUP BY ALL HAVING count(*) >= 20)
    JOIN national_means USING (price_date)
    LEFT JOIN own USING (price_date, merchant_id, banner_id, store_id, product_id, cantidad)
    GROUP BY ALL
), by_province AS (
    SELECT price_date, province, weight, avg(total) AS mean_total, count(*) AS n
    FROM baskets JOIN store_dimension USING (merchant_id, banner_id, store_id) JOIN population_weights USING (province)
    GROUP BY ALL
)
SELECT price_date, sum(mean_total * weight) AS national_value, sum(weight) AS weight_covered, sum(n)::BIGINT AS n_stores
FROM by_province
GROUP BY price_date
