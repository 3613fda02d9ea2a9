-- uses: located_baskets
WITH points AS (
    SELECT *, count(*) OVER () AS n_stores, avg(basket_total) OVER () AS mean_basket,
           quantile_cont(basket_total, 0.05) OVER () AS p5, quantile_cont(basket_total, 0.95) OVER () AS p95
    FROM located_baskets
    WHERE month = (SELECT max(month) FROM located_baskets) AND lat BETWEEN -55 AND -22 AND lon BETWEEN -73 AND -53
), placed AS (
    SELECT *, if(p95 - p5 < 0.0001, 0.5, least(1, greatest(0, (basket_total - p5) / (p95 - p5)))) AS ramp_position,
           least(2 * ramp_position, 1) AS lower_half, greatest(2 * ramp_position - 1, 0) AS upper_half
    FROM points
)
SELECT merchant_id, banner_id, store_id, month, lat, lon, coalesce(chain, 'Desconocida') AS chain,
       coalesce(store_name, '') AS store_name, coalesce(locality, '') AS locality,
       coalesce(province, '') AS province, coalesce(region, '') AS region,
       basket_total, n_own, n_imputed, ramp_position,
       printf('#%02x%02x%02x',
              round(46 + 195 * lower_half - 10 * upper_half)::INT,
              round(204 - 8 * lower_half - 120 * upper_half)::INT,
              round(113 - 98 * lower_half + 45 * upper_half)::INT) AS colour,
       n_stores, mean_basket
FROM placed
