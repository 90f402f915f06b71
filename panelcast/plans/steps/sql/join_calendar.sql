-- uses: prepare_panel
SELECT store_id, item_id, sales, d, date, wm_yr_wk, event_name_1, event_type_1, snap_ca, snap_tx, snap_nv
FROM prepare_panel
