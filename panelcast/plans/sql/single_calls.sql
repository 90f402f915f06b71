SELECT DISTINCT request_id AS call_id, body FROM forecast_requests
