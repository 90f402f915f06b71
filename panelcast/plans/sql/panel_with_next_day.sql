-- uses: prepare_panel as wide_panel
SELECT * FROM wide_panel
UNION ALL BY NAME
SELECT * FROM (
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, retail_calendar.*
    FROM sales_wide, retail_calendar
    WHERE date = (SELECT max(date) + 1 FROM wide_panel)
) LEFT JOIN listed_prices USING (store_id, item_id, wm_yr_wk)
