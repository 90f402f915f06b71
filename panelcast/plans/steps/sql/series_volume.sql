-- uses: series_stats
SELECT store_id, item_id, total_sales FROM series_stats
