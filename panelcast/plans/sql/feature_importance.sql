SELECT model_name, model_version,
       row_number() OVER (PARTITION BY model_id ORDER BY count(*) DESC, feature)::INT AS feature_rank,
       feature, count(*) AS n_splits, sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model_id), 0) AS gain_share
FROM model_nodes JOIN model_versions USING (model_id)
WHERE feature <> 'leaf'
GROUP BY model_id, model_name, model_version, feature
QUALIFY feature_rank <= 15
