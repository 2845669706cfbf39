"""finplan: monthly revenue planning analytics on Spark.

The package cleans revenue files and warehouse actuals, derives calendar,
rolling and lag features per series, reports revenue against budget, prior
year and stored forecasts, flags outliers, answers a standard set of KPI
queries and trains linear and boosted-tree forecasters for every series in
parallel.  Every operator is a ``DataFrame -> DataFrame`` function; only the
writers in :mod:`finplan.sources` and the jobs in :mod:`finplan.plans` run
Spark actions.
"""

__version__ = "0.1.0"
