-- uses: prepare_panel
SELECT store_id, item_id, date, row_number() OVER (PARTITION BY id ORDER BY date)::INT AS row_no, sales
FROM prepare_panel
ORDER BY store_id, item_id, date
