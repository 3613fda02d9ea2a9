-- uses: area_series
SELECT s.*, ago.basket_value AS year_ago_value, (s.basket_value / nullif(ago.basket_value, 0) - 1) * 100 AS yoy_pct
FROM area_series s
LEFT JOIN area_series ago
       ON ago.area_level = s.area_level AND ago.area = s.area AND ago.month = (s.month[1:4]::INT - 1) || s.month[5:7]
