SELECT store_id, item_id, date, units AS sales, report_id, reported_at,
       count(*) OVER (PARTITION BY store_id, item_id, date) AS n_reports
FROM (SELECT DISTINCT * FROM sales_reports)
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date IS NOT NULL AND units IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, date ORDER BY reported_at DESC, report_id DESC) = 1
