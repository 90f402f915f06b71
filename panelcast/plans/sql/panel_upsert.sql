-- uses: merged_panel
SELECT store_id, item_id, date, wm_yr_wk, sales, sell_price, origin FROM merged_panel
