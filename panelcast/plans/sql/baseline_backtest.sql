-- uses: baseline_errors
SELECT store_id, fold, train_end, test_end, count(*) AS n_test, count(*) FILTER (sales > 0) AS n_scored,
       avg(abs(miss) / sales) FILTER (sales > 0) AS mape, sqrt(avg(miss * miss)) AS rmse
FROM baseline_errors
GROUP BY ALL
