-- uses: naive_forecasts
SELECT store_id, item_id, count(*) AS n_scored, avg(abs(sales - level) / sales) AS mape_level,
       avg(abs(sales - weekly) / sales) AS mape_weekly, avg(abs(sales - blend) / sales) AS mape_blend
FROM naive_forecasts
WHERE sales > 0
GROUP BY ALL
