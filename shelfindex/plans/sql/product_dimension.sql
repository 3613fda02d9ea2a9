WITH coded AS (
    SELECT *, nullif(ltrim(trim(ean, E' \t\r\n'), '0'), '') AS product_id FROM product_master
)
SELECT product_id, row_id, descripcion AS description, marca AS brand, rubro AS department, categoria AS category,
       subcategoria AS subcategory, proveedor AS supplier, count(*) OVER (PARTITION BY product_id) AS n_master_rows
FROM coded
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1
