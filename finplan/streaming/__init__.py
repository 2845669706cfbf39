"""Streaming jobs: incremental actuals loads, live budget variance, forecast scoring."""
