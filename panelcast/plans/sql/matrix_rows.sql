-- uses: series_stats
SELECT f.* REPLACE (greatest(sales, 0) AS sales), active,
       [lag_7, lag_14, lag_28, rolling_mean_7, rolling_mean_28, rolling_std_7, rolling_std_28,
        day_of_week, day_of_month, week_of_year, month, year, is_weekend, has_event, snap_flag,
        coalesce(sell_price, 0), coalesce(price_change, 0)] AS features
FROM build_features f
JOIN series_stats USING (store_id, item_id)
WHERE f.sales IS NOT NULL
