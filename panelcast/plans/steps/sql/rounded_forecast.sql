-- uses: naive_forecasts
SELECT store_id, item_id, date, round_even(level, 2) AS predicted_sales FROM naive_forecasts
