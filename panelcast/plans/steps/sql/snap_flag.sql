-- uses: panel_features
SELECT store_id, item_id, date, snap_flag FROM panel_features
