-- uses: excluded_merchants, product_dimension, store_dimension
WITH typed AS (
    SELECT row_id, fecha AS price_date,
           try_cast(regexp_extract(trim(id_comercio, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS merchant_id,
           try_cast(regexp_extract(trim(id_bandera, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS banner_id,
           try_cast(regexp_extract(trim(id_sucursal, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS store_id,
           nullif(ltrim(trim(id_producto, E' \t\r\n'), '0'), '') AS product_id,
           try_cast(regexp_extract(trim(productos_precio_lista, E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE)
               AS list_price
    FROM daily_prices
)
SELECT typed.*, description, brand, department, category, subcategory, supplier,
       province, region, chain, lat, lon, neighbourhood, store_name, store_type, locality
FROM typed
ANTI JOIN excluded_merchants USING (merchant_id)
LEFT JOIN product_dimension USING (product_id)
LEFT JOIN store_dimension USING (merchant_id, banner_id, store_id)
