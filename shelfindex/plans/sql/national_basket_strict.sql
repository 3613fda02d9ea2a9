-- uses: monthly_prices, label_stores, store_dimension
WITH rejected AS (
    SELECT merchant_id, banner_id, store_id FROM label_stores
    EXCEPT
    SELECT merchant_id, banner_id, store_id FROM store_dimension
), own AS (
    SELECT * FROM monthly_prices JOIN basket_items ON product_id = ean
    ANTI JOIN rejected USING (merchant_id, banner_id, store_id)
), national_means AS (
    SELECT month, product_id, cantidad, avg(mean_price) AS national_price FROM own GROUP BY ALL
), baskets AS (
    SELECT month, merchant_id, banner_id, store_id, sum(cantidad * coalesce(mean_price, national_price)) AS total
    FROM (SELECT month, merchant_id, banner_id, store_id FROM own GROUP BY ALL HAVING count(*) >= 20)
    JOIN national_means USING (month)
    LEFT JOIN own USING (month, merchant_id, banner_id, store_id, product_id, cantidad)
    GROUP BY ALL
), by_province AS (
    SELECT month, province, poblacion, avg(total) AS mean_total, count(*) AS n
    FROM baskets JOIN store_dimension USING (merchant_id, banner_id, store_id) JOIN provinces ON provincia = province
    GROUP BY ALL
), totals AS (
    SELECT month, sum(mean_total * poblacion) / sum(poblacion) AS national_value, sum(n)::BIGINT AS n_stores
    FROM by_province GROUP BY month
)
SELECT *, (national_value / lag(national_value) OVER (ORDER BY month) - 1) * 100 AS change_pct FROM totals
