-- uses: prepare_panel
SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales FROM prepare_panel
