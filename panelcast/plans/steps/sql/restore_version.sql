-- uses: holdout_predictions
SELECT * REPLACE (
    (SELECT 'unit_forecaster-v' || (max(model_version) + 1)
     FROM model_versions WHERE model_name = 'unit_forecaster') AS model
)
FROM holdout_predictions
