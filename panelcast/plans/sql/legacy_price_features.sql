-- uses: build_features
WITH carried AS (
    SELECT store_id, item_id, date, snap_ca,
           last_value(sell_price IGNORE NULLS) OVER in_store AS price,
           last_value(CASE WHEN sell_price IS NOT NULL THEN item_id END IGNORE NULLS) OVER in_store AS lender
    FROM prepare_panel
    WINDOW in_store AS (PARTITION BY store_id ORDER BY item_id, date)
), changed AS (
    SELECT store_id, item_id, date, price AS sell_price, coalesce(lender <> item_id, false) AS borrowed,
           price - lag(price) OVER (PARTITION BY store_id, item_id ORDER BY date) AS price_change,
           coalesce(snap_ca, 0) AS snap_flag
    FROM carried
)
SELECT * FROM changed SEMI JOIN build_features USING (store_id, item_id, date)
