-- uses: panel_with_next_day as prepare_panel, build_features
SELECT store_id, item_id, date, lag_7, lag_14, lag_28, rolling_mean_7, rolling_mean_28, rolling_std_7,
       rolling_std_28, day_of_week, day_of_month, week_of_year, month, year, is_weekend, has_event, snap_flag,
       coalesce(sell_price, 0) AS sell_price, coalesce(price_change, 0) AS price_change
FROM build_features
WHERE date = (SELECT max(date) FROM prepare_panel)
