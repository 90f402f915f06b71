-- uses: registered_models as models, raw_predictions
SELECT model_name, model_version, n_test, n_scored, rmse, mape, (1 - mape) * 100 AS accuracy_pct,
       row_number() OVER (ORDER BY rmse, model_id)::INT AS model_rank
FROM (
    SELECT model_id, count(*) AS n_test, count(*) FILTER (sales > 0) AS n_scored,
           sqrt(avg(pow(sales - raw, 2))) AS rmse, avg(abs(sales - prediction) / sales) FILTER (sales > 0) AS mape
    FROM model_inputs JOIN raw_predictions USING (features)
    GROUP BY model_id
) JOIN models USING (model_id)
