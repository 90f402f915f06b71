-- uses: reached_leaves
SELECT features, model_id, base_score + list_sum(leaves) AS raw, greatest(raw, 0) AS prediction
FROM reached_leaves JOIN models USING (model_id)
