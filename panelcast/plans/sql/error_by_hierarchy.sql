-- uses: raw_predictions
SELECT level, member, count(*) AS n_test, count(*) FILTER (sales > 0) AS n_scored,
       sum(sales)::BIGINT AS actual_total, sum(prediction) AS predicted_total,
       avg(abs(sales - prediction) / sales) FILTER (sales > 0) AS mape, sqrt(avg(pow(sales - prediction, 2))) AS rmse
FROM (
    SELECT sales, prediction, unnest(['total', 'state', 'store', 'category', 'department', 'item']) AS level,
           unnest(['all', state_id, store_id, cat_id, dept_id, item_id]) AS member
    FROM model_inputs JOIN raw_predictions USING (features)
)
GROUP BY ALL
