-- uses: build_features
SELECT store_id, item_id, date, COLUMNS('^(lag|rolling)_') FROM build_features
