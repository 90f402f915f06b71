-- uses: fold_summary
SELECT 'nightly' AS experiment, 'baseline_active' AS run_name, *
FROM (
    SELECT 'fold_' || fold || '_mape' AS entry_name, mape AS metric_value FROM fold_results
    UNION ALL SELECT 'mean_mape', mean_mape FROM fold_summary
    UNION ALL SELECT 'approx_accuracy_pct', (1 - mean_mape) * 100 FROM fold_summary
)
