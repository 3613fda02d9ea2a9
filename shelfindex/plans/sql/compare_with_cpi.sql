-- uses: national_basket, cpi_series
WITH official AS (
    SELECT month, cpi_change_pct, food_change_pct,
           cpi_level / (SELECT nullif(cpi_level, 0) FROM cpi_series WHERE month = '2024-03') * 100 AS cpi_index,
           food_level / (SELECT nullif(food_level, 0) FROM cpi_series WHERE month = '2024-03') * 100 AS food_index
    FROM cpi_series
), indexed AS (
    SELECT month, national_value,
           national_value / first(national_value) OVER (ORDER BY month) * 100 AS basket_index,
           (national_value / lag(national_value) OVER (ORDER BY month) - 1) * 100 AS change_pct
    FROM national_basket
    WHERE month >= '2024-03'
)
SELECT indexed.*, cpi_index, food_index, cpi_change_pct, food_change_pct,
       basket_index - cpi_index AS index_gap, change_pct - cpi_change_pct AS change_gap
FROM indexed LEFT JOIN official USING (month)
