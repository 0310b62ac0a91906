"""Time-based splits, so that no model is evaluated on hours earlier than its training data.

Positions index distinct hours, not rows, so an hour's rows stay in the same split across all
systems. Boundaries are computed from the hours alone and applied as a filter, with no join.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.errors import InputError
from ridetide.functions.columns import first_match, lookup
from ridetide.functions.wallclock import time_literal
from ridetide.models.features import (
    ALL_FEATURES,
    validate_category_cardinality,
    require_training_columns,
)
from ridetide.runtime import cached, lookup_join

TEST_SHARE = 0.2
FOLDS = 5


class Timeline:
    """A zero-based chronological index of a table's distinct hours.

    Row numbers are partitioned by year and offset by the hour count of earlier years, so no task
    sorts more than one year's hours.
    """

    def __init__(self, hourly: DataFrame):
        hours = hourly.select("hour").distinct()
        year = F.year("hour")
        hours_per_year = dict(sorted(hours.groupBy(year).count().collect()))
        if not hours_per_year:
            raise InputError("The hourly table has no rows")
        offsets = dict(
            zip(hours_per_year, accumulate(hours_per_year.values(), initial=0))
        )
        index_in_year = (
            F.row_number().over(Window.partitionBy(year).orderBy("hour")) - 1
        )
        self.size = sum(hours_per_year.values())
        self.index = hours.withColumn(
            "time_index", lookup(year, offsets).cast("bigint") + index_in_year
        )

    def train_size(self, test_share: float) -> int:
        """Return the number of training hours. Raises if the train or test set would be empty."""
        size = int(self.size * (1 - test_share))
        if not 0 < size < self.size:
            raise InputError(
                f"A test share of {test_share} of {self.size} hours "
                "leaves the train or the test side empty"
            )
        return size

    def hours_at(self, positions: Iterable[int]) -> dict[int, datetime]:
        """Collect the hours at a small number of positions, keyed by position."""
        matches = self.index.filter(F.col("time_index").isin(*positions))
        return dict(matches.select("time_index", "hour").collect())


@dataclass(frozen=True)
class TimeSplit:
    """Expanding-window validation folds followed by the test period.

    ``starts`` holds the first hour of each fold's validation period and then that of the test
    period. Each period is used to evaluate a model trained on all earlier hours.
    """

    starts: tuple[datetime, ...]

    @classmethod
    def of(
        cls, hourly: DataFrame, test_share: float = TEST_SHARE, folds: int = 0
    ) -> "TimeSplit":
        """Hold out the last ``test_share`` of the hours and split the rest into equal folds.

        Training hours form ``folds + 1`` parts; the first takes the remainder and is train-only.
        """
        require_training_columns(hourly)
        with cached(
            hourly.select("hour", *ALL_FEATURES.categorical).distinct()
        ) as calendar:
            validate_category_cardinality(calendar)
            timeline = Timeline(calendar)
            train_size = timeline.train_size(test_share)
            if not 0 <= folds < train_size:
                raise InputError(
                    f"Cannot lay out {folds} folds on {train_size} train hours"
                )
            fold_size = train_size // (folds + 1)
            positions = [
                train_size - remaining * fold_size for remaining in range(folds, -1, -1)
            ]
            hours = timeline.hours_at(positions)
        return cls(tuple(hours[position] for position in positions))

    @property
    def folds(self) -> int:
        """The number of folds, which is also the index of the test period."""
        return len(self.starts) - 1

    def period(self) -> Column:
        """Return a row's period index: -1 before the first fold, folds from 0, test period last."""
        cases = (
            (self._before(period), period - 1) for period in range(len(self.starts))
        )
        return first_match(cases, self.folds)

    def rows_before(self, hourly: DataFrame, period: int) -> DataFrame:
        """Return the training rows for a period."""
        return hourly.filter(self._before(period))

    def rows_in(self, hourly: DataFrame, period: int) -> DataFrame:
        """Return the evaluation rows for a period."""
        rows = hourly.filter(~self._before(period))
        return rows if period == self.folds else self.rows_before(rows, period + 1)

    def train(self, hourly: DataFrame) -> DataFrame:
        """Return all rows before the test period."""
        return self.rows_before(hourly, self.folds)

    def test(self, hourly: DataFrame) -> DataFrame:
        """Return the rows in the test period."""
        return self.rows_in(hourly, self.folds)

    def _before(self, period: int) -> Column:
        return F.col("hour") < time_literal(self.starts[period])


def explode_later_periods(period: Column, last_period: int) -> Column:
    """Explode ``period`` into the later periods, through ``last_period``, that train on it."""
    return F.explode(F.sequence(period + 1, F.lit(last_period)))


def get_training_rows(hourly: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Return the rows before the held-out test period."""
    return TimeSplit.of(hourly, test_share).train(hourly)


def label_split(hourly: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Add each row's ``time_index`` and its ``split``, ``train`` or ``test``."""
    require_training_columns(hourly)
    timeline = Timeline(hourly)
    label = F.when(
        F.col("time_index") < timeline.train_size(test_share), "train"
    ).otherwise("test")
    indexed = lookup_join(hourly, timeline.index, ["hour"], timeline.size)
    return indexed.withColumn("split", label)


def describe_folds(hourly: DataFrame, split: TimeSplit) -> DataFrame:
    """Summarize each fold's training and validation hours and row counts."""
    period, fold = F.col("period"), F.col("fold")
    period_stats = (
        split.train(hourly)
        .groupBy(split.period().alias("period"))
        .agg(
            F.count_distinct("hour").alias("hours"),
            F.count("*").alias("rows"),
            F.min("hour").alias("start"),
            F.max("hour").alias("end"),
        )
    )
    fold_ids = F.sequence(F.greatest(period, F.lit(0)), F.lit(split.folds - 1))
    train_aggs = (
        F.sum(F.when(period < fold, F.col(name))).alias(f"train_{name}")
        for name in ("hours", "rows")
    )
    validation_aggs = (
        F.max(F.when(period == fold, F.col(name))).alias(f"validation_{name}")
        for name in ("start", "end", "hours", "rows")
    )
    by_fold = period_stats.withColumn("fold", F.explode(fold_ids)).groupBy(fold)
    return by_fold.agg(*train_aggs, *validation_aggs)


def get_system_test_starts(
    hourly: DataFrame, test_share: float = TEST_SHARE
) -> DataFrame:
    """Return ``test_start`` for a per-system split, omitting systems with too few hours.

    Each window partition holds one system's distinct hours, so the date range bounds its size.
    """
    system_window = Window.partitionBy("system_id")
    position = F.row_number().over(system_window.orderBy("hour")) - 1
    train_size = F.floor(F.count("*").over(system_window) * (1 - test_share))
    return (
        hourly.select("system_id", "hour")
        .distinct()
        .withColumn("is_start", (position == train_size) & (train_size > 0))
        .filter("is_start")
        .select("system_id", F.col("hour").alias("test_start"))
    )
