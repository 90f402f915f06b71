-- uses: panel_features
SELECT store_id, item_id, date, price_change FROM panel_features
