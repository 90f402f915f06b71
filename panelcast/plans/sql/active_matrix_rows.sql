-- uses: matrix_rows
SELECT * FROM matrix_rows WHERE active
