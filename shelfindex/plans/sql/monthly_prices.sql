-- uses: clean_prices
SELECT merchant_id, banner_id, store_id, product_id, strftime(price_date, '%Y-%m') AS month,
       avg(price) AS mean_price, count(*) AS n_prices
FROM clean_prices
GROUP BY ALL
