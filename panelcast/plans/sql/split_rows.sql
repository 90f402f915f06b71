-- uses: matrix_rows
SELECT *, max(date) OVER (PARTITION BY id) - 28 AS split_date FROM matrix_rows
