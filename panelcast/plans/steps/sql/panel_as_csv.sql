-- uses: prepare_panel
-- CSV has one spelling for an empty text and for null. Only in ids is it read as the former.
SELECT * REPLACE (nullif(event_name_1, '') AS event_name_1, nullif(event_type_1, '') AS event_type_1) FROM prepare_panel
