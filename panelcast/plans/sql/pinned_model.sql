SELECT * FROM model_versions WHERE model_name = 'unit_forecaster' AND model_version = 2
