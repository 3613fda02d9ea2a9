-- uses: typed_price_lines
WITH cells AS (
    SELECT *, unnest(precios) AS cell, generate_subscripts(precios, 1) AS cell_no
    FROM typed_price_lines
    WHERE NOT is_trailer AND NOT is_overlong
), typed AS (
    SELECT line_id, cell_no, file_id, merchant_id, banner_id, store_id, product_id,
           try_strptime(
               regexp_extract(lower(trim(price_columns[cell_no], E' \t\r\n')), '^precio_([0-9]{8})$', 1), '%Y%m%d'
           )::DATE AS price_date,
           try_cast(regexp_extract(trim(cell, E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS raw_price
    FROM cells
)
SELECT * FROM typed WHERE price_date IS NOT NULL AND raw_price > 0
