"""Default business settings for jobs."""

HORIZON = 28  # forecast horizon and backtest holdout, in days
N_SPLITS = 3  # folds of a walk-forward backtest
ZERO_RATIO_THRESHOLD = (
    0.70  # a series is active if its fraction of zero-sales days is below this
)
TOP_SERIES = 20  # best sellers covered by the ensemble reports
TREE_WEIGHT = 0.7  # weight of the tree model in the blend
SEASONAL_WEIGHT = 0.3  # weight of the seasonal model in the blend
EARLY_STOPPING_ROUNDS = (
    50  # boosting rounds without validation improvement before stopping
)
TOP_FEATURES = 15  # features listed in an importance report
SAMPLE_SIZE = 500  # rows sampled to explain a model
SEED = 42

STORE = "CA_1"  # store used by single-store jobs
SNAP_COLUMN = "snap_ca"  # SNAP benefit flag column in single-store files
MODEL_NAME = "unit_forecaster"
PINNED_VERSION = 2  # registered model version that serves requests
EXPERIMENT = "unit_forecasts"
