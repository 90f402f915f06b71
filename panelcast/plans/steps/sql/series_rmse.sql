-- uses: holdout_rows
SELECT store_id, item_id, count(*) AS n_test, sqrt(avg(pow(sales - rolling_mean_28, 2))) AS rmse
FROM holdout_rows WHERE active GROUP BY ALL
