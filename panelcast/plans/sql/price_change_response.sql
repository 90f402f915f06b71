-- uses: active_panel
WITH around AS (
    SELECT id, date, lag(sell_price) OVER (PARTITION BY id ORDER BY date) AS old_price,
           CASE WHEN count(sales) OVER week_from = 7 THEN avg(sales) OVER week_from END AS mean_after
    FROM panel_features
    WINDOW week_from AS (PARTITION BY id ORDER BY date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
)
SELECT store_id, item_id, date, old_price, sell_price AS new_price, rolling_mean_7 AS mean_before, mean_after,
       CASE WHEN rolling_mean_7 > 0 THEN mean_after / rolling_mean_7 END AS sales_ratio
FROM active_panel JOIN around USING (id, date)
WHERE price_change <> 0
