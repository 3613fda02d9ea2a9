-- uses: product_universe
SELECT row_number() OVER (ORDER BY n_rows DESC, product_id) AS ranking, product_id, n_rows, n_stores, description, brand
FROM product_universe
QUALIFY ranking <= 10
