-- uses: raw_predictions
SELECT store_id, item_id, date, sales, prediction, 'unit_forecaster-v2' AS model
FROM model_inputs JOIN raw_predictions USING (features)
