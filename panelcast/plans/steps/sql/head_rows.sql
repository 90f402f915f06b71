-- uses: prepare_panel
SELECT * FROM prepare_panel ORDER BY store_id, item_id, date LIMIT 3
