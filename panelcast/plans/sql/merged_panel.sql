-- uses: prepare_panel as wide_panel, current_reports
WITH reports AS (
    SELECT * FROM current_reports SEMI JOIN sales_wide USING (store_id, item_id) SEMI JOIN retail_calendar USING (date)
), days AS (
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, retail_calendar.*
    FROM sales_wide, retail_calendar
    WHERE date <= greatest((SELECT max(date) FROM reports), (SELECT max(date) FROM wide_panel))
)
SELECT days.*, coalesce(reports.sales, wide.sales) AS sales, sell_price,
       CASE WHEN report_id IS NOT NULL THEN 'report' WHEN is_cell THEN 'wide' ELSE 'gap' END AS origin
FROM days
LEFT JOIN reports USING (store_id, item_id, date)
LEFT JOIN (SELECT id, date, sales, true AS is_cell FROM wide_panel) wide USING (id, date)
LEFT JOIN listed_prices USING (store_id, item_id, wm_yr_wk)
