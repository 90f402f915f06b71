-- uses: score_batch_records
SELECT * EXCLUDE (error) FROM score_batch_records QUALIFY count(error) OVER (PARTITION BY batch_id) = 0
