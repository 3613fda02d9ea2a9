-- uses: store_dimension
WITH capital AS (
    SELECT merchant_id, banner_id, store_id, neighbourhood,
           coalesce(list_sort(list(DISTINCT barrio) FILTER (barrio IS NOT NULL)), []) AS mentioned,
           coalesce(bool_or(barrio <> neighbourhood), false) AS is_misleading
    FROM store_dimension LEFT JOIN neighbourhood_boxes ON contains(lower(store_name), lower(barrio))
    WHERE province IN (SELECT provincia FROM provinces WHERE is_capital)
    GROUP BY ALL
)
SELECT *, 100 * count(neighbourhood) OVER () / count(*) OVER () AS assigned_pct FROM capital
