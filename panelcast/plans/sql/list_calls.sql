SELECT DISTINCT batch_id AS call_id, body FROM forecast_batches
