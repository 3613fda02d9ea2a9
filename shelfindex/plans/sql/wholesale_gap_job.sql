-- uses: clean_prices
WITH store_prices AS (
    SELECT merchant_id, banner_id, store_id, product_id, strftime(price_date, '%Y-%m') AS month,
           contains(lower(file_name), 'mayorista') AS is_wholesale, avg(price) AS price
    FROM clean_prices JOIN price_files USING (file_id) GROUP BY ALL
)
SELECT product_id, month, product_id IN (SELECT ean FROM basket_items) AS in_basket,
       count(*) FILTER (is_wholesale) AS n_wholesale_stores, avg(price) FILTER (is_wholesale) AS wholesale_price,
       count(*) FILTER (NOT is_wholesale) AS n_retail_stores, avg(price) FILTER (NOT is_wholesale) AS retail_price,
       if(abs(wholesale_price - retail_price) < 0.0001, 0, (wholesale_price / retail_price - 1) * 100) AS gap_pct
FROM store_prices
GROUP BY product_id, month
