-- uses: store_basket
WITH months AS (
    SELECT month, count(*) AS n_stores, lag(month) OVER (ORDER BY month) AS previous,
           lag(count(*), 1, 0) OVER (ORDER BY month) AS n_before
    FROM store_basket
    WHERE month >= '2023-05'
    GROUP BY month
), links AS (
    SELECT m.month, previous, n_stores, count(p.month) AS n_matched, n_before - count(p.month) AS n_left,
           sum(b.basket_total) FILTER (p.month IS NOT NULL) / sum(p.basket_total) AS link
    FROM months m
    JOIN store_basket b ON b.month = m.month
    LEFT JOIN store_basket p
           ON p.month = previous
          AND p.merchant_id = b.merchant_id AND p.banner_id = b.banner_id AND p.store_id = b.store_id
    GROUP BY m.month, previous, n_stores, n_before
)
SELECT * EXCLUDE (previous),
       CASE WHEN bool_and(previous IS NULL OR link IS NOT NULL) OVER (ORDER BY month)
            THEN 100 * product(coalesce(link, 1)) OVER (ORDER BY month) END AS chained_index
FROM links
