-- uses: national_basket, region_basket, province_basket
SELECT 'national' AS area_level, 'national' AS area, month, national_value AS basket_value FROM national_basket
UNION ALL SELECT 'region', region, month, region_value FROM region_basket
UNION ALL SELECT 'province', province, month, province_value FROM province_basket
