-- uses: active_matrix_rows
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY sum(sales) DESC, item_id)::INT AS sales_rank,
       item_id, sum(sales)::BIGINT AS total_sales
FROM active_matrix_rows
GROUP BY store_id, item_id
QUALIFY sales_rank <= 20
