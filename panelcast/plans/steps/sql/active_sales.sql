-- uses: active_panel
SELECT store_id, item_id, date, sales FROM active_panel
