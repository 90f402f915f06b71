-- uses: panel_features
SELECT store_id, item_id, date, day_of_month FROM panel_features
