"""Reusable DataFrame transformations: top-N per key, gap filling and unpivoting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.schemas import SYSTEM_HOUR

SUMMED_HOURS = "summed_hours"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``position``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so even a heavily
    skewed key shuffles at most ``limit`` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1).drop("position")


def latest_runs(hourly: DataFrame) -> DataFrame:
    """Deduplicate by system and hour, keeping the row from the latest run."""
    return first_per_key(hourly, SYSTEM_HOUR, [F.desc("run_generated_at")])


def count_hours(hourly: DataFrame) -> Column:
    """Count the hours in a group, summing ``SUMMED_HOURS`` if the rows are pre-aggregated."""
    return F.sum(SUMMED_HOURS) if SUMMED_HOURS in hourly.columns else F.count("*")


def zero_fill_slots(
    df: DataFrame,
    keys: Sequence[str],
    slot_col: str,
    num_slots: int | Column,
    count_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and slot from 0 to ``num_slots - 1``, zero-filling missing slots.

    ``df`` must have at most one row per key and slot. Each row is exploded to cover the adjacent
    missing slots, which avoids the second scan of the input that a join to a grid would need.
    """
    window = Window.partitionBy(*keys).orderBy(slot_col)
    first_slot = F.when(F.lag(slot_col).over(window).isNull(), 0).otherwise(
        F.col(slot_col)
    )
    last_slot = F.coalesce(F.lead(slot_col).over(window), F.lit(num_slots)) - 1
    is_original = F.col("filled_slot") == F.col(slot_col)
    return (
        df.withColumn("covered", F.sequence(first_slot, last_slot))
        .withColumn("filled_slot", F.explode("covered"))
        .withColumns(
            {name: F.when(is_original, F.col(name)).otherwise(0) for name in count_cols}
        )
        .withColumn(slot_col, F.col("filled_slot"))
        .drop("covered", "filled_slot")
    )


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build an expression that explodes a row into one row per variant, named in ``label_col``."""
    structs = (
        F.struct(F.lit(name).alias(label_col), *alias_columns(columns))
        for name, columns in variants.items()
    )
    return F.inline(F.array(*structs))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column statistics list every column of an empty table."""
    null_row = df.sparkSession.range(0, 1, 1, 1).drop("id")
    return df.unionByName(null_row, allowMissingColumns=True)
