-- uses: listed_prices
SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales, date, wm_yr_wk,
       event_name_1, event_type_1, snap_ca, snap_tx, snap_nv, sell_price
FROM (FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_[0-9]+$'))))
JOIN retail_calendar USING (d)
LEFT JOIN listed_prices USING (store_id, item_id, wm_yr_wk)
