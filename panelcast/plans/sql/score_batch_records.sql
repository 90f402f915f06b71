-- uses: list_records as records, answered_records
SELECT call_id AS batch_id, pos, item_id, predicted_sales, error FROM answered_records
