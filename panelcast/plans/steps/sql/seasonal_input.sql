-- uses: active_panel
SELECT store_id, item_id, date AS ds, sales AS y FROM active_panel
