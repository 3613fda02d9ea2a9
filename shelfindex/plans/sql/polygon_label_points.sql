-- uses: scan_geojson
SELECT feature_id, name, polygon_no, list_avg(lons) AS label_lon, list_avg(lats) AS label_lat
FROM scan_geojson
QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY n_vertices DESC, polygon_no) = 1
