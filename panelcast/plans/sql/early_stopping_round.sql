-- uses: registered_models as models, reached_leaves
WITH stages AS (
    SELECT model_name, model_version, sales, base_score, leaves, unnest(range(1, len(leaves) + 1))::INT AS n_trees
    FROM model_inputs JOIN reached_leaves USING (features) JOIN models USING (model_id)
), curves AS (
    SELECT model_name, model_version, n_trees,
           sqrt(avg(pow(sales - base_score - list_sum(leaves[:n_trees]), 2))) AS rmse
    FROM stages
    GROUP BY ALL
), bests AS (
    SELECT *,
           (min({'rmse': rmse, 'n': n_trees}) OVER (PARTITION BY model_name, model_version ORDER BY n_trees)).n AS best
    FROM curves
), stops AS (
    SELECT model_name, model_version, coalesce(min(n_trees) FILTER (n_trees = best + 50), max(n_trees)) AS last_tree,
           coalesce(min(best) FILTER (n_trees = best + 50), max(best)) AS kept_tree
    FROM bests
    GROUP BY ALL
)
SELECT curves.*, n_trees <= last_tree AS reached, n_trees = kept_tree AS is_best
FROM curves JOIN stops USING (model_name, model_version)
