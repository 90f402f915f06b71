-- uses: matrix_rows
SELECT DISTINCT date FROM matrix_rows
