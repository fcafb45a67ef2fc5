"""Production defaults for the click models."""

# Minimum row count for a value to keep its own category, for full logs and for small extracts.
MIN_CATEGORY_ROWS = 100_000
MIN_CATEGORY_ROWS_SMALL_DATA = 100

# Class weights. Clicks are rare, so these give both classes roughly equal total weight.
CLICK_WEIGHT = 0.985
NO_CLICK_WEIGHT = 0.015

# Train/test split.
SPLIT_SEED = 11
TRAIN_PERCENT = 80

# The main model predicts a click above this probability.
CLICK_THRESHOLD = 0.4955

# Regularisation parameters and iteration limit for the logistic models.
ONE_HOT_REG_PARAM = 0.0275
SCALED_REG_PARAM = 0.3
SPARSE_L1_RATIO = 0.8
MAX_ITERATIONS = 1000

# Hyperparameters for the tree model and its PCA features.
N_COMPONENTS = 10
TREE_DEPTH = 5
TREE_BINS = 32

# A numeric column with at most this many distinct values is treated as categorical.
MAX_CATEGORICAL_VALUES = 10

# Inner boundaries of the fixed buckets.
BUCKET_SPLITS = (0.0, 15.0)
