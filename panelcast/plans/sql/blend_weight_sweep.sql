-- uses: raw_predictions
WITH errors AS (
    SELECT id, sales, pct::INT AS tree_weight_pct,
           sales - pct / 100 * prediction - (1 - pct / 100) * greatest(rolling_mean_28, 0) AS miss
    FROM model_inputs JOIN raw_predictions USING (features), range(0, 101, 10) weights(pct)
    WHERE active
), series AS (
    SELECT id, tree_weight_pct, avg(abs(miss) / sales) FILTER (sales > 0) AS mape,
           sum(miss * miss) AS squares, count(*) AS n
    FROM errors
    GROUP BY ALL
), scores AS (
    SELECT tree_weight_pct, count(mape) AS n_series, avg(mape) AS mean_mape, sqrt(sum(squares) / sum(n)) AS rmse
    FROM series
    GROUP BY ALL
)
SELECT *, mean_mape / (SELECT nullif(mean_mape, 0) FROM scores WHERE tree_weight_pct = 100) AS mape_ratio,
       row_number() OVER (ORDER BY rmse, tree_weight_pct DESC) = 1 AS is_best
FROM scores
