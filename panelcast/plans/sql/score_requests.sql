-- uses: answered_records
SELECT call_id AS request_id, item_id, predicted_sales, model FROM answered_records WHERE error IS NULL
