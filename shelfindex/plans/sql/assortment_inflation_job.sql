-- uses: monthly_prices, product_dimension
WITH prices AS (
    SELECT *, dense_rank() OVER (ORDER BY month) AS month_no FROM monthly_prices WHERE month >= '2023-05'
), products AS (
    SELECT later.product_id, later.month, count(earlier.mean_price) AS n_pairs,
           geomean(later.mean_price / earlier.mean_price) AS ratio
    FROM prices AS later
    LEFT JOIN (SELECT * REPLACE (month_no + 1 AS month_no) FROM prices) AS earlier
    USING (merchant_id, banner_id, store_id, product_id, month_no)
    GROUP BY ALL
), links AS (
    SELECT group_level, group_name, month, count(ratio) AS n_products, sum(n_pairs)::BIGINT AS n_pairs,
           geomean(ratio) AS link, month = min(month) OVER (PARTITION BY group_level, group_name) AS is_first
    FROM (
        SELECT 'total' AS group_level, 'total' AS group_name, * FROM products
        UNION ALL
        SELECT 'department', department, products.*
        FROM products JOIN product_dimension USING (product_id) WHERE department IS NOT NULL
    )
    GROUP BY group_level, group_name, month
)
SELECT * EXCLUDE (is_first),
       if(bool_and(is_first OR link IS NOT NULL) OVER so_far, product(if(is_first, 100, link)) OVER so_far, NULL)
           AS chained_index
FROM links
WINDOW so_far AS (PARTITION BY group_level, group_name ORDER BY month)
