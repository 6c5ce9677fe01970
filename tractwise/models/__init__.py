"""Forecasting and prediction models, each evaluated on held-out dates against a simple baseline."""
