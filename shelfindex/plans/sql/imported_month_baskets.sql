-- uses: store_basket
SELECT * FROM store_basket WHERE month = (SELECT max(month) FROM store_basket)
