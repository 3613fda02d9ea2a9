-- uses: enrich_daily_prices
SELECT row_id, price_date, merchant_id, banner_id, store_id, product_id, description, brand, department, chain,
       province, list_price,
       try_cast(regexp_extract(trim(productos_precio_promo, E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS promo_price,
       productos_leyenda_promo AS promo_terms,
       CASE WHEN list_price >= 5 AND promo_price >= 5 THEN 100 * (list_price - promo_price) / list_price END
           AS discount_pct
FROM enrich_daily_prices JOIN daily_prices USING (row_id)
WHERE promo_price IS NOT NULL OR trim(promo_terms, E' \t\r\n') <> ''
