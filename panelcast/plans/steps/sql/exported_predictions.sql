-- uses: holdout_predictions
SELECT * FROM holdout_predictions
