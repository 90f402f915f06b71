-- uses: fold_bounds
SELECT fold, CASE WHEN date <= train_end THEN 'train' ELSE 'test' END AS role, store_id, item_id, date, sales
FROM backtest_rows JOIN fold_bounds ON date <= test_end
