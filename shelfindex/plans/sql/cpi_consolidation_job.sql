-- uses: semester_series_job, cpi_series
WITH history AS (
    SELECT month, max(period) AS source_period, arg_max(basket_value, period) AS national_value
    FROM semester_series_job
    WHERE area_level = 'national' AND month >= '2023-05'
    GROUP BY month
), official AS (
    SELECT month, cpi_change_pct, food_change_pct,
           cpi_level / (SELECT nullif(cpi_level, 0) FROM cpi_series WHERE month = '2023-05') * 100 AS cpi_index,
           food_level / (SELECT nullif(food_level, 0) FROM cpi_series WHERE month = '2023-05') * 100 AS food_index
    FROM cpi_series
), indexed AS (
    SELECT *, national_value / first(national_value) OVER (ORDER BY month) * 100 AS basket_index,
           (national_value / lag(national_value) OVER (ORDER BY month) - 1) * 100 AS change_pct
    FROM history
)
SELECT indexed.*, cpi_index, food_index, cpi_change_pct, food_change_pct,
       basket_index - cpi_index AS index_gap, change_pct - cpi_change_pct AS change_gap
FROM indexed LEFT JOIN official USING (month)
