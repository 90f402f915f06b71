-- uses: prepare_panel
SELECT store_id, item_id, date, wm_yr_wk, sell_price FROM prepare_panel
