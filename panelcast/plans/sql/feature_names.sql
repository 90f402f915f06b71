SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (
    SELECT ['lag_7', 'lag_14', 'lag_28', 'rolling_mean_7', 'rolling_mean_28', 'rolling_std_7', 'rolling_std_28',
            'day_of_week', 'day_of_month', 'week_of_year', 'month', 'year', 'is_weekend', 'has_event', 'snap_flag',
            'sell_price', 'price_change'] AS names
)
