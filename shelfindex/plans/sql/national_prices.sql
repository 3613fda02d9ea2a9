-- uses: monthly_prices
SELECT product_id, month, count(*) AS n_stores, avg(mean_price) AS national_price,
       avg(mean_price) * cantidad AS subtotal,
       sum(avg(mean_price) * cantidad) OVER (PARTITION BY month) AS month_total
FROM monthly_prices JOIN basket_items ON product_id = ean
GROUP BY product_id, month, cantidad
