-- uses: product_dimension
SELECT ean AS product_id, nombre AS name, categoria AS category, cantidad AS quantity, is_anchor,
       coalesce(n_master_rows, 0) AS n_master_rows, description AS master_description, brand AS master_brand
FROM basket_items LEFT JOIN product_dimension p ON p.product_id = ean
