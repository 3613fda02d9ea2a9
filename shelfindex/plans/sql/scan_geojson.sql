WITH features AS MATERIALIZED (
    SELECT feature_id, feature::JSON AS body FROM province_shapes WHERE json_valid(feature)
), shapes AS (
    SELECT feature_id, body ->> '$.properties.name' AS name,
           CASE body ->> '$.geometry.type'
               WHEN 'Polygon' THEN [json_extract(body, '$.geometry.coordinates')]
               WHEN 'MultiPolygon' THEN json_extract(body, '$.geometry.coordinates[*]')
           END AS polygons
    FROM features
), rings AS (
    SELECT feature_id, generate_subscripts(polygons, 1) AS polygon_no, name,
           try_cast(json_extract(unnest(polygons), '$[0]') AS DOUBLE[][]) AS ring
    FROM shapes
)
SELECT feature_id, polygon_no, name, len(ring) AS n_vertices,
       [vertex[1] FOR vertex IN ring] AS lons, [vertex[2] FOR vertex IN ring] AS lats
FROM rings
WHERE n_vertices > 0 AND list_count(lons) = n_vertices AND list_count(lats) = n_vertices
