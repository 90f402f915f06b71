-- uses: matrix_rows
SELECT store_id, item_id, date, active, sales, features FROM matrix_rows
