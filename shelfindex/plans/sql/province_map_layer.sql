-- uses: polygon_label_points, province_basket, province_spellings
WITH latest AS (
    SELECT province, province_value,
           min(province_value) OVER () AS low, avg(province_value) OVER () AS mid, max(province_value) OVER () AS high
    FROM province_basket
    WHERE month = (SELECT max(month) FROM province_basket)
), shapes AS (
    SELECT *, coalesce(listed_name, nullif(trim(name, E' \t\r\n'), '')) AS province
    FROM polygon_label_points LEFT JOIN province_spellings ON spelling = trim(name, E' \t\r\n')
)
SELECT feature_id, (SELECT max(month) FROM province_basket) AS month, province, label_lon, label_lat, province_value,
       (province_value / mid - 1) * 100 AS vs_mean_pct,
       CASE WHEN high - low < 0.0001 THEN 0.5
            WHEN province_value <= mid THEN 0.5 * (province_value - low) / (mid - low)
            ELSE 0.5 + 0.5 * (province_value - mid) / (high - mid) END AS colour_position
FROM shapes LEFT JOIN latest USING (province)
