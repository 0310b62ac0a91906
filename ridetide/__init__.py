"""Hourly demand analytics and forecasting for cycle-hire systems, on Apache Spark."""

__version__ = "0.1.0"
