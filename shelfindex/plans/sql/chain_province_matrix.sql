-- uses: enrich_daily_prices
WITH reporting AS (
    SELECT DISTINCT chain, province, merchant_id, banner_id, store_id FROM enrich_daily_prices WHERE chain IS NOT NULL
), grid AS (
    SELECT chain, unnest((SELECT list(provincia) FROM provinces)) AS province
    FROM (SELECT DISTINCT chain FROM reporting)
)
SELECT chain, province, count(store_id) AS n_stores, (count(store_id) > 0)::BIGINT AS presence
FROM grid LEFT JOIN reporting USING (chain, province)
GROUP BY ALL
