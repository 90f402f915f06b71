-- uses: matrix_rows as model_inputs, raw_predictions
SELECT store_id, item_id, date, sales, prediction FROM model_inputs JOIN raw_predictions USING (features)
