-- uses: pinned_model
WITH RECURSIVE nodes AS (
    SELECT * FROM model_nodes JOIN pinned_model USING (model_id)
), depths AS (
    SELECT tree_no, node_no, 0 AS level FROM nodes WHERE node_no = 0
    UNION ALL
    SELECT tree_no, unnest([left_no, right_no]), level + 1
    FROM depths JOIN nodes USING (tree_no, node_no)
    WHERE feature <> 'leaf'
)
SELECT model_name, model_version, tree_no,
       count(*)::INT AS n_nodes, count(*) FILTER (feature = 'leaf')::INT AS n_leaves,
       max(level) AS depth, min(leaf_value) FILTER (feature = 'leaf') AS min_leaf,
       max(leaf_value) FILTER (feature = 'leaf') AS max_leaf, base_score
FROM nodes JOIN depths USING (tree_no, node_no)
GROUP BY ALL
