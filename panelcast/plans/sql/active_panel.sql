-- uses: series_stats
SELECT build_features.* FROM build_features JOIN series_stats USING (store_id, item_id) WHERE active
