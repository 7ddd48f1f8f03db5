"""Forecasting models: boosted trees, per-series challengers and baselines."""
