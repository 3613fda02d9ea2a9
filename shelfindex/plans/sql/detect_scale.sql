-- uses: unpivot_prices, excluded_merchants
WITH anchor_prices AS (
    SELECT file_id, raw_price
    FROM unpivot_prices ANTI JOIN excluded_merchants USING (merchant_id)
    WHERE product_id IN (SELECT ean FROM basket_items WHERE is_anchor)
)
SELECT file_id, count(raw_price) AS n_anchor_prices, median(raw_price) AS anchor_median,
       CASE WHEN anchor_median > 1e4 AND anchor_median <= 1e6 THEN 100
            WHEN anchor_median > 1e6 AND anchor_median <= 1e10 THEN 10000
            ELSE 1 END::BIGINT AS factor
FROM price_files LEFT JOIN anchor_prices USING (file_id)
GROUP BY file_id
