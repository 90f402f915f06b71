-- uses: matrix_rows as backtest_rows
SELECT fold, dates[step * fold + 1] AS train_end, dates[least(step * fold + 29, len(dates))] AS test_end
FROM (
    SELECT dates, len(dates) // 4 AS step, unnest([1, 2, 3]) AS fold
    FROM (SELECT list(DISTINCT date ORDER BY date) AS dates FROM backtest_rows)
)
