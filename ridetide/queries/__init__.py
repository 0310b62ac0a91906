"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the input tables as ``<name>.parquet``. Queries that run a full job write its
outputs to a new work folder; use :mod:`ridetide.plans` to write to a persistent location.
"""
