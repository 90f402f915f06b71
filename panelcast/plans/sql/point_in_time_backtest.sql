-- uses: fold_bounds
WITH choices AS (
    SELECT fold, train_end, test_end, store_id, item_id, active,
           10 * count(*) FILTER (date <= train_end AND sales = 0) < 7 * count(*) FILTER (date <= train_end) AS chosen
    FROM build_features JOIN series_stats USING (store_id, item_id), fold_bounds
    GROUP BY ALL
), counts AS (
    SELECT fold, train_end, count(*) FILTER (chosen) AS n_chosen, count(*) FILTER (chosen AND NOT active) AS n_added,
           count(*) FILTER (active AND NOT chosen) AS n_missed
    FROM choices
    GROUP BY ALL
), errors AS (
    SELECT fold, sales, sales - greatest(rolling_mean_28, 0) AS miss
    FROM backtest_rows JOIN choices USING (store_id, item_id)
    WHERE chosen AND date > train_end AND date <= test_end
)
SELECT counts.*, count(sales) AS n_test, count(*) FILTER (sales > 0) AS n_scored,
       avg(abs(miss) / sales) FILTER (sales > 0) AS mape, sqrt(avg(miss * miss)) AS rmse
FROM counts LEFT JOIN errors USING (fold)
GROUP BY ALL
