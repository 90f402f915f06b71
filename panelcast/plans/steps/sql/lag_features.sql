-- uses: panel_features
SELECT store_id, item_id, date, lag_7, lag_14, lag_28 FROM panel_features
