-- uses: active_panel, holiday_calendar
SELECT frame.*, holiday
FROM (
    SELECT store_id, item_id, date AS ds, 0 AS horizon, sales AS y FROM active_panel
    UNION ALL
    SELECT store_id, item_id, last_date + step, step, NULL
    FROM (SELECT *, unnest(range(1, 29))::INT AS step
          FROM (SELECT store_id, item_id, max(date) AS last_date FROM active_panel GROUP BY ALL))
) frame
LEFT JOIN holiday_calendar ON date = ds
