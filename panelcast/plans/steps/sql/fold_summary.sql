-- uses: fold_results
SELECT count(mape) AS n_folds, avg(mape) AS mean_mape FROM fold_results
