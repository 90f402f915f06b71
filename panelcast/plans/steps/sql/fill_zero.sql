-- uses: build_features
SELECT store_id, item_id, date,
       COLUMNS('^(lag_|rolling_|day_of_|week_of_year|month|year|is_weekend|has_event|snap_flag)')::DOUBLE,
       coalesce(sell_price, 0) AS sell_price, coalesce(price_change, 0) AS price_change
FROM build_features
