-- uses: area_series
SELECT s.*, s.basket_value / base.basket_value * 100 AS basket_index,
       CASE WHEN s.month > '2023-06'
            THEN (s.basket_value / lag(s.basket_value) OVER history - 1) * 100 END AS change_pct
FROM area_series s
LEFT JOIN area_series base ON (base.area_level, base.area, base.month) = (s.area_level, s.area, '2023-05')
WHERE s.month >= '2023-05'
WINDOW history AS (PARTITION BY s.area_level, s.area ORDER BY s.month)
