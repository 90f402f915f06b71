-- uses: panel_features
SELECT store_id, item_id, date, sell_price FROM panel_features
