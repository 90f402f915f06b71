-- uses: active_matrix_rows as backtest_rows, fold_bounds
SELECT store_id, fold, train_end, test_end, sales, sales - greatest(rolling_mean_28, 0) AS miss
FROM backtest_rows JOIN fold_bounds ON date > train_end AND date <= test_end
