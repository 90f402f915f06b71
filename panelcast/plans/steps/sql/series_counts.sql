-- uses: series_stats
SELECT count(DISTINCT item_id) AS n_items, count(*) AS n_series, count(*) FILTER (active) AS n_active FROM series_stats
