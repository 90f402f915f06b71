-- uses: checked_records
SELECT call_id AS request_id, item_id, error IS NULL AS valid, error FROM checked_records
