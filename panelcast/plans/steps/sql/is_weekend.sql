-- uses: panel_features
SELECT store_id, item_id, date, is_weekend FROM panel_features
