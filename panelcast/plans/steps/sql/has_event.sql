-- uses: panel_features
SELECT store_id, item_id, date, has_event FROM panel_features
