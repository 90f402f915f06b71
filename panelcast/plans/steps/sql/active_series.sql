-- uses: series_stats
SELECT store_id, item_id FROM series_stats WHERE active
