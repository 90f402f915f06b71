-- uses: panel_features
SELECT store_id, item_id, date, month, year FROM panel_features
