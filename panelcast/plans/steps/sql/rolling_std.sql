-- uses: panel_features
SELECT store_id, item_id, date, rolling_std_7, rolling_std_28 FROM panel_features
