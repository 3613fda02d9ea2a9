-- uses: file_set_baskets, store_dimension, population_weights
WITH by_province AS (
    SELECT file_set AS period, month, province, region, weight, avg(basket_total) AS amount
    FROM file_set_baskets
    JOIN store_dimension USING (merchant_id, banner_id, store_id)
    JOIN population_weights USING (province)
    WHERE kind = 'period'
    GROUP BY ALL
), areas AS (
    SELECT period, 'province' AS area_level, province AS area, month, amount AS basket_value FROM by_province
    UNION ALL SELECT period, 'region', region, month, avg(amount) FROM by_province GROUP BY ALL
    UNION ALL SELECT period, 'national', 'national', month, sum(amount * weight) FROM by_province GROUP BY ALL
)
SELECT *, CASE WHEN area_level = 'national'
               THEN (basket_value / lag(basket_value) OVER history - 1) * 100 END AS change_pct
FROM areas
WINDOW history AS (PARTITION BY period, area_level, area ORDER BY month)
