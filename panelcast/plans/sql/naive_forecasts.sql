-- uses: holdout_rows
SELECT store_id, item_id, date, sales, greatest(rolling_mean_28, 0) AS level, greatest(lag_7, 0) AS weekly,
       0.7 * level + 0.3 * weekly AS blend
FROM holdout_rows
WHERE active
