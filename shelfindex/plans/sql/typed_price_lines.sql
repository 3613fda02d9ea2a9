-- The wide lines of listed files with typed keys, their header, and why a line cannot be used.
SELECT line_id, file_id, precios, price_columns,
       try_cast(regexp_extract(trim(id_comercio, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS merchant_id,
       try_cast(regexp_extract(trim(id_bandera, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS banner_id,
       try_cast(regexp_extract(trim(id_sucursal, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS store_id,
       nullif(ltrim(trim(id_producto, E' \t\r\n'), '0'), '') AS product_id,
       coalesce(starts_with(lower(id_comercio), 'última'), false) AS is_trailer,
       coalesce(len(precios), 0) > coalesce(len(price_columns), 0) AS is_overlong
FROM price_lines JOIN price_files USING (file_id)
