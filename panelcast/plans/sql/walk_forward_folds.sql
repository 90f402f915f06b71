-- uses: fold_bounds
SELECT fold, train_end, test_end, count(*) FILTER (date <= train_end) AS n_train,
       count(*) FILTER (date > train_end) AS n_test, count(*) FILTER (date > train_end AND sales > 0) AS n_scored
FROM backtest_rows JOIN fold_bounds ON date <= test_end
GROUP BY ALL
