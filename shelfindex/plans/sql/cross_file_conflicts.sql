-- uses: clean_prices
SELECT merchant_id, banner_id, store_id, product_id, price_date,
       count(*) AS n_files, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) > 0.005 AS is_conflict,
       last(file_id ORDER BY arrived_at, file_id) AS latest_file_id,
       last(price ORDER BY arrived_at, file_id) AS latest_price
FROM clean_prices JOIN price_files USING (file_id)
GROUP BY ALL
HAVING count(*) >= 2
