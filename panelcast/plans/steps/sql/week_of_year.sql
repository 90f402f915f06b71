-- uses: panel_features
SELECT store_id, item_id, date, week_of_year FROM panel_features
