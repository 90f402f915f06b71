-- uses: answered_records
SELECT request_id, received_at, item_id, predicted_sales, model, error
FROM answered_records JOIN (SELECT DISTINCT request_id, received_at FROM forecast_requests) ON request_id = call_id
