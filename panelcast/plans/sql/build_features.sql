-- uses: panel_features
SELECT * FROM panel_features
WHERE lag_7 + lag_14 + lag_28 + rolling_mean_7 + rolling_mean_28 IS NOT NULL
