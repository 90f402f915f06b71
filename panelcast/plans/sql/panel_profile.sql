-- uses: series_stats
WITH kept AS (
    SELECT store_id, sum(n_rows) AS kept_rows, count(*) FILTER (active) AS kept_series
    FROM series_stats
    GROUP BY store_id
)
SELECT store_id, count(DISTINCT item_id) AS n_series, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date,
       count(*) - count(sales) AS n_null_sales, count(*) - count(sell_price) AS n_null_prices,
       coalesce(max(kept_rows), 0)::BIGINT AS n_feature_rows, n_rows - n_feature_rows AS n_dropped,
       coalesce(max(kept_series), 0) AS n_active
FROM prepare_panel LEFT JOIN kept USING (store_id)
GROUP BY store_id
