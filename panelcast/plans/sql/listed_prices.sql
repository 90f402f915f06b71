SELECT DISTINCT store_id, item_id, wm_yr_wk, CASE WHEN isfinite(sell_price) THEN sell_price END AS sell_price
FROM sell_prices
