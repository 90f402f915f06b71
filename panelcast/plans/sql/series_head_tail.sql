-- uses: build_features
SELECT store_id, item_id, date,
       row_number() OVER (PARTITION BY id ORDER BY date)::INT AS row_no,
       (row_number() OVER (PARTITION BY id ORDER BY date DESC) - 1)::INT AS rows_after, sales
FROM build_features
QUALIFY row_no <= 3 OR rows_after < 10
