-- uses: naive_forecasts
SELECT store_id, item_id, date, sales FROM naive_forecasts WHERE sales > 0
