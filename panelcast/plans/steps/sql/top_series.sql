-- uses: series_stats
SELECT store_id, item_id, total_sales FROM series_stats WHERE active
ORDER BY total_sales DESC, store_id, item_id LIMIT 1
