-- uses: series_stats
SELECT store_id, item_id, zero_pct FROM series_stats
