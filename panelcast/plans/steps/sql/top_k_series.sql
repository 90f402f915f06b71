-- uses: active_matrix_rows
SELECT store_id, item_id, sum(sales)::BIGINT AS total_sales
FROM active_matrix_rows
GROUP BY store_id, item_id
ORDER BY total_sales DESC, store_id, item_id
LIMIT 20
