-- uses: split_rows
SELECT store_id, item_id, date, split_date, CASE WHEN date <= split_date THEN 'train' ELSE 'test' END AS role
FROM split_rows
