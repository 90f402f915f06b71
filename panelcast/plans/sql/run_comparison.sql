WITH latest AS (
    SELECT *, CASE WHEN kind = 'metric' AND isfinite(metric_value) THEN metric_value END AS score,
           CASE WHEN kind = 'param' THEN param_value END AS setting
    FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, kind, entry_name ORDER BY logged_at DESC, entry_id DESC) = 1
), runs AS (
    SELECT run_id,
           last(experiment ORDER BY logged_at, entry_id) AS experiment,
           last(run_name ORDER BY logged_at, entry_id) AS run_name,
           max(setting) FILTER (entry_name = 'max_depth') AS max_depth,
           max(setting) FILTER (entry_name = 'learning_rate') AS learning_rate,
           max(setting) FILTER (entry_name = 'dataset') AS dataset,
           max(score) FILTER (entry_name = 'fold_1_mape') AS fold_1_mape,
           max(score) FILTER (entry_name = 'fold_2_mape') AS fold_2_mape,
           max(score) FILTER (entry_name = 'fold_3_mape') AS fold_3_mape,
           list_count([fold_1_mape, fold_2_mape, fold_3_mape])::INT AS n_folds,
           list_avg([fold_1_mape, fold_2_mape, fold_3_mape]) AS mean_mape
    FROM latest
    GROUP BY run_id
)
SELECT *, (1 - mean_mape) * 100 AS accuracy_pct,
       CASE WHEN n_folds = 3
            THEN row_number() OVER (PARTITION BY experiment, n_folds ORDER BY round(mean_mape, 9), run_id)
       END::INT AS run_rank
FROM runs
