-- uses: split_rows
SELECT store_id, item_id, active, split_date, count(*) FILTER (date <= split_date) AS n_train,
       count(*) FILTER (date > split_date) AS n_test, count(*) FILTER (date > split_date AND sales > 0) AS n_scored
FROM split_rows
GROUP BY ALL
