-- uses: group_rankings, store_basket
SELECT report, name, month, n_stores, mean_basket, vs_mean_pct, ranking
FROM group_rankings
WHERE report <> 'province' AND month = (SELECT max(month) FROM store_basket)
