-- uses: label_stores
SELECT row_id, lat, lon, arg_min(barrio, priority) AS neighbourhood, count(priority) AS n_boxes
FROM label_stores
LEFT JOIN neighbourhood_boxes ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
WHERE province IN (SELECT provincia FROM provinces WHERE is_capital)
GROUP BY ALL
