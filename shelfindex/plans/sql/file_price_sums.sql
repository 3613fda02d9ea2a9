-- uses: clean_prices
SELECT file_id, merchant_id, banner_id, store_id, product_id, strftime(price_date, '%Y-%m') AS month,
       sum(price) AS price_sum, count(*) AS n_prices
FROM clean_prices
WHERE product_id IN (SELECT ean FROM basket_items)
GROUP BY ALL
