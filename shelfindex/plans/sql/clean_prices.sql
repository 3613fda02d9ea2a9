-- uses: unpivot_prices, detect_scale, excluded_merchants
SELECT file_id, merchant_id, banner_id, store_id, product_id, price_date, raw_price / factor AS price, line_id
FROM unpivot_prices JOIN detect_scale USING (file_id) ANTI JOIN excluded_merchants USING (merchant_id)
WHERE merchant_id IS NOT NULL AND banner_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  AND raw_price / factor >= 5
QUALIFY row_number() OVER (
    PARTITION BY file_id, merchant_id, banner_id, store_id, product_id, price_date ORDER BY line_id DESC, cell_no DESC
) = 1
