"""Metrics, curves, backtests and comparisons of scored rows, for many groups in one job."""
