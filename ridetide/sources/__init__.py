"""Readers and writers: Parquet, CSV, JSON, drop folders, SQL tables and databases."""
