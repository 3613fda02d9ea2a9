-- uses: temporal_coverage, daily_national_basket, region_basket, national_basket, population_weights
WITH amounts AS (
    SELECT 'temporal_coverage' AS table_name, n_prices::DOUBLE AS amount FROM temporal_coverage
    UNION ALL SELECT 'daily_national_basket', national_value FROM daily_national_basket
    UNION ALL SELECT 'province_basket', province_value FROM province_basket
    UNION ALL SELECT 'region_basket', region_value FROM region_basket
    UNION ALL SELECT 'national_basket', national_value FROM national_basket
    UNION ALL SELECT 'basket_definition', cantidad FROM basket_items
    UNION ALL SELECT 'population_weights', weight FROM population_weights
)
SELECT table_name, count(*) AS n_rows, sum(amount) AS control_sum FROM amounts GROUP BY table_name
