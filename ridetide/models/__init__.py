"""Demand models: time-based splits, a linear baseline, a random forest, and evaluation metrics."""
