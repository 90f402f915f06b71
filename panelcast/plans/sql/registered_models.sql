SELECT * FROM model_versions
