SELECT store_id, item_id, COLUMNS('^d_[0-9]+$') FROM sales_wide
