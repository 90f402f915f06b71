-- uses: prepare_panel
SELECT store_id, item_id, date, CASE WHEN sales < 0 THEN 0 ELSE sales END AS sales FROM prepare_panel
