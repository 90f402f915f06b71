-- uses: checked_records as model_inputs, raw_predictions
SELECT call_id, pos, item_id, round_even(prediction, 2) AS predicted_sales, error, features,
       CASE WHEN error IS NULL THEN 'unit_forecaster-v2' END AS model
FROM model_inputs LEFT JOIN raw_predictions USING (features)
