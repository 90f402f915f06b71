-- uses: holdout_rows as model_inputs, pinned_model as models, feature_names
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS vector_no, features
    FROM (SELECT DISTINCT features FROM model_inputs WHERE features IS NOT NULL)
), nodes AS MATERIALIZED (
    SELECT * FROM model_nodes SEMI JOIN models USING (model_id) LEFT JOIN feature_names USING (feature)
), walk AS (
    SELECT vector_no, model_id, tree_no, node_no FROM vectors, nodes WHERE node_no = 0
    UNION ALL
    SELECT vector_no, model_id, tree_no, CASE WHEN features[place] < threshold THEN left_no ELSE right_no END
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN vectors USING (vector_no)
    WHERE feature <> 'leaf'
)
SELECT features, model_id, leaves
FROM (
    SELECT vector_no, model_id, list(leaf_value ORDER BY tree_no) AS leaves
    FROM walk JOIN nodes USING (model_id, tree_no, node_no)
    WHERE feature = 'leaf'
    GROUP BY ALL
) JOIN vectors USING (vector_no)
