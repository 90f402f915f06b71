-- uses: price_upsert, merged_panel
SELECT days.* EXCLUDE (sell_price), CASE WHEN isfinite(merged.sell_price) THEN merged.sell_price END AS sell_price
FROM merged_panel days LEFT JOIN price_upsert merged USING (store_id, item_id, wm_yr_wk)
