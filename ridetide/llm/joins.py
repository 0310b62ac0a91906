"""Skew-aware join between a DataFrame and its own per-key aggregates."""

from pyspark.sql import DataFrame


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key across tasks.

    AQE only splits a skewed join when both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would be joined without one, so a rebalance is forced.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)
