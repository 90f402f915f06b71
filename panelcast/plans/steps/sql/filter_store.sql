-- uses: prepare_panel
SELECT * FROM prepare_panel WHERE store_id = 'CA_1'
