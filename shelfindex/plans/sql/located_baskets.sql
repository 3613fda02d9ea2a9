-- uses: store_basket, store_dimension
SELECT b.*, s.* EXCLUDE (merchant_id, banner_id, store_id), p.is_metro
FROM store_basket b
LEFT JOIN store_dimension s USING (merchant_id, banner_id, store_id)
LEFT JOIN provinces p ON p.provincia = s.province
