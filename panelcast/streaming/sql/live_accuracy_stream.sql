-- uses: answered_records, current_reports
WITH matches AS (
    SELECT sold.store_id, date, greatest(sales, 0) AS units, units - predicted_sales AS miss
    FROM answered_records served
    JOIN (SELECT DISTINCT request_id, store_id FROM forecast_requests) caller ON request_id = call_id
    JOIN current_reports sold ON sold.store_id = caller.store_id AND sold.item_id = served.item_id
        AND year(date) = features[12] AND month(date) = features[11] AND day(date) = features[9]
)
SELECT store_id, date, count(*) AS n_matched, count(*) FILTER (units > 0) AS n_scored,
       avg(abs(miss) / units) FILTER (units > 0) AS mape, sqrt(avg(miss * miss)) AS rmse
FROM matches
GROUP BY ALL
