-- uses: panel_features
SELECT store_id, item_id, date, rolling_mean_7, rolling_mean_28 FROM panel_features
