-- uses: split_rows
SELECT * FROM split_rows WHERE date > split_date
