-- uses: fold_results
SELECT fold, mape, (1 - mape) * 100 AS accuracy_pct FROM fold_results
