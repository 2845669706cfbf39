"""Planning constants and defaults shared by the operators.

Every threshold is also a keyword argument of the operator that uses it; the
values here are the defaults of the planning rules.
"""

from __future__ import annotations

# Series key of the revenue file and of the reports.
SERIES_KEYS: tuple[str, ...] = ("department", "region")

# Series key of warehouse actuals, which report one row per payer line.
PRODUCT_SERIES_KEYS: tuple[str, ...] = ("department", "region", "product_line")

# Columns a revenue file must carry.
REQUIRED_COLUMNS: tuple[str, ...] = ("period", "department", "region", "actual_revenue")

# Money columns of the revenue file that are read as numbers.
MONEY_COLUMNS: tuple[str, ...] = (
    "actual_revenue",
    "budget_revenue",
    "prior_year_revenue",
    "cost",
    "gross_margin",
    "variance_vs_budget",
    "variance_vs_prior_year",
)

# Model features, in the order the models store their coefficients.
FEATURES: tuple[str, ...] = (
    "period_index",
    "month_sin",
    "month_cos",
    "is_q4",
    "rolling_3m_avg",
    "rolling_12m_avg",
    "lag_1m",
    "lag_12m",
)
TARGET = "actual_revenue"

COST_RATIO = 0.65            # cost assumed for a row that reports none
ROW_BUDGET_BAND = 5.0        # per-row budget band, percent
CELL_BUDGET_BAND = 10.0      # monthly department budget band, percent
KPI_STATUS_BAND = 0.05       # KPI budget status band, fraction of budget
ACCURATE_PCT = 5.0           # forecast error up to this is accurate
ACCEPTABLE_PCT = 15.0        # forecast error up to this is acceptable
Z_THRESHOLD = 2.5            # department z-score that marks an anomaly
TOP_ANOMALIES = 20           # rows in the top-anomalies KPI
MIN_TRAIN_ROWS = 12          # usable rows a series needs to get a model
TRAIN_FRACTION = 0.8         # leading share of usable rows used for training
HORIZON = 12                 # months forecast after a series' last period
BAND_SIGMAS = 1.96           # history deviations on each side of a forecast
TOP_MODELS = 10              # series shown by the model jobs

LINEAR_MODEL = "linear_regression"
BOOSTED_MODEL = "xgboost"

# Boosted-tree parameters.
BOOST_TREES = 200
BOOST_DEPTH = 4
BOOST_RATE = 0.05
BOOST_SUBSAMPLE = 0.8
BOOST_COLSAMPLE = 0.8
BOOST_LAMBDA = 1.0
BOOST_MIN_CHILD_WEIGHT = 1.0
BOOST_SEED = 42
