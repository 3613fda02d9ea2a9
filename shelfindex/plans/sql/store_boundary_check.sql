-- uses: store_dimension, province_spellings
WITH features AS MATERIALIZED (
    SELECT feature_id, feature::JSON AS body FROM province_shapes WHERE json_valid(feature)
), shapes AS (
    SELECT feature_id, nullif(trim(body ->> '$.properties.name', E' \t\r\n'), '') AS spelling,
           CASE body ->> '$.geometry.type'
               WHEN 'Polygon' THEN [json_extract(body, '$.geometry.coordinates')]
               WHEN 'MultiPolygon' THEN json_extract(body, '$.geometry.coordinates[*]')
           END AS polygons
    FROM features
), parts AS (
    SELECT feature_id, generate_subscripts(polygons, 1) AS polygon_no, json_extract(unnest(polygons), '$[*]') AS rings
    FROM shapes
), outlines AS (
    SELECT feature_id, polygon_no, generate_subscripts(rings, 1) AS ring_no, try_cast(unnest(rings) AS DOUBLE[][]) AS ring
    FROM parts
), edges AS (
    SELECT feature_id, polygon_no, ring_no, unnest(ring) AS a, unnest(list_concat(ring[2:], ring[:1])) AS b FROM outlines
), per_ring AS (
    SELECT row_id, feature_id, polygon_no, ring_no,
           count_if((a[2] > lat) <> (b[2] > lat) AND lon < a[1] + (b[1] - a[1]) * (lat - a[2]) / (b[2] - a[2])) % 2 = 1
               AS is_inside,
           bool_or((b[1] - a[1]) * (lat - a[2]) = (b[2] - a[2]) * (lon - a[1])
                   AND lon BETWEEN least(a[1], b[1]) AND greatest(a[1], b[1])) AS is_on_edge
    FROM store_dimension JOIN edges ON lat BETWEEN least(a[2], b[2]) AND greatest(a[2], b[2])
    GROUP BY ALL
), holders AS (
    SELECT row_id, feature_id FROM per_ring GROUP BY row_id, feature_id, polygon_no
    HAVING bool_or(is_on_edge) OR list(ring_no) FILTER (is_inside) = [1]
)
SELECT merchant_id, banner_id, store_id, province, lat, lon, feature_id,
       coalesce(listed_name, spelling) AS located_province,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates' WHEN feature_id IS NULL THEN 'outside'
            WHEN region IS NULL THEN 'unlabelled' WHEN province = located_province THEN 'match' ELSE 'mismatch'
       END AS status
FROM store_dimension
LEFT JOIN (SELECT row_id, min(feature_id) AS feature_id FROM holders GROUP BY row_id) USING (row_id)
LEFT JOIN shapes USING (feature_id)
LEFT JOIN province_spellings USING (spelling)
