-- uses: repriced_panel as prepare_panel, build_features
SELECT store_id, item_id, date, sales, lag_7, rolling_mean_28, rolling_std_7, snap_flag, sell_price, price_change
FROM build_features
