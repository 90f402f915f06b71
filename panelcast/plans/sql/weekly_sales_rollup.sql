-- uses: prepare_panel
SELECT level, member, wm_yr_wk, min(date) AS week_start, coalesce(sum(sales), 0)::BIGINT AS units,
       coalesce(sum(sales * sell_price), 0) AS revenue,
       coalesce(sum(sales) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units,
       count(*) - count(sales) AS n_null_days
FROM (
    SELECT *, unnest(['total', 'state', 'store', 'category', 'department']) AS level,
           unnest(['all', state_id, store_id, cat_id, dept_id]) AS member
    FROM prepare_panel
)
GROUP BY level, member, wm_yr_wk
