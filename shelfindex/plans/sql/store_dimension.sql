-- uses: label_stores, assign_neighbourhood
SELECT merchant_id, banner_id, store_id, row_id, province, region, chain, l.lat, l.lon, neighbourhood,
       sucursales_nombre AS store_name, sucursales_tipo AS store_type, localidad_nombre AS locality
FROM label_stores l JOIN store_master USING (row_id) LEFT JOIN assign_neighbourhood USING (row_id)
WHERE merchant_id IS NOT NULL AND banner_id IS NOT NULL AND store_id IS NOT NULL AND NOT is_web AND NOT is_mislocated
QUALIFY row_number() OVER (PARTITION BY merchant_id, banner_id, store_id ORDER BY row_id) = 1
