-- uses: prepare_panel
SELECT 'null_cells' AS check_name, count(*) AS n_found FROM prepare_panel WHERE sales IS NULL
UNION ALL SELECT 'negative_cells', count(*) FROM prepare_panel WHERE sales < 0
UNION ALL SELECT 'unpriced_sales', count(*) FROM prepare_panel WHERE sales > 0 AND sell_price IS NULL
UNION ALL SELECT 'null_snap_days', count(*) FROM retail_calendar WHERE snap_ca + snap_tx + snap_nv IS NULL
UNION ALL SELECT 'repeated_prices', count(*) - (SELECT count(*) FROM listed_prices) FROM sell_prices
UNION ALL SELECT 'missing_prices', count(*) FROM listed_prices WHERE sell_price IS NULL
UNION ALL SELECT 'unknown_series_prices', count(*) FROM listed_prices ANTI JOIN sales_wide USING (store_id, item_id)
UNION ALL SELECT 'unknown_week_prices', count(*) FROM listed_prices ANTI JOIN retail_calendar USING (wm_yr_wk)
UNION ALL SELECT 'unpriced_series', count(*)
FROM sales_wide ANTI JOIN (FROM listed_prices WHERE sell_price IS NOT NULL) USING (store_id, item_id)
