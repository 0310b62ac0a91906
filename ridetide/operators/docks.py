"""Daily departures, arrivals and running bike balance per dock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetide.operators.reshape import explode_variants
from ridetide.operators.trips import get_valid_trips

_DOCK_DAY_KEYS = ["system_id", "dock_id", "day"]


def compute_daily_balance(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and the running balance extremes per dock and day.

    The balance starts at 0 each day, and events with the same timestamp are netted.
    ``bikes_needed`` and ``slots_needed`` are the peak deficit and surplus, first reached at
    ``emptiest_at`` and ``fullest_at``. A trip missing a valid duration or an end dock produces no
    arrival. Events are pre-aggregated by hour to reduce skew from very busy docks.
    """
    duration = F.col("duration_s")
    start_time = F.col("start_time")
    event_time = F.col("time")
    end_time = F.when(duration >= 0, F.timestamp_add("SECOND", duration, start_time))
    event_variants = {
        "departure": {"dock_id": F.col("start_dock_id"), "time": start_time},
        "arrival": {"dock_id": F.col("end_dock_id"), "time": end_time},
    }
    event_counts = (
        get_valid_trips(trips)
        .select("system_id", explode_variants("kind", event_variants))
        .dropna(subset=["dock_id", "time"])
        .groupBy("system_id", "dock_id", event_time)
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}s")
                for kind in event_variants
            )
        )
    )
    net_flow = F.col("arrivals") - F.col("departures")
    event_counts = event_counts.withColumns(
        {
            "day": event_time.cast("date"),
            "hour": F.hour(event_time),
            "low": F.struct(net_flow.alias("level"), event_time),
            "high": F.struct((-net_flow).alias("level"), event_time),
        }
    )
    daily = _merge_periods(
        _merge_periods(event_counts, [*_DOCK_DAY_KEYS, "hour"], "time"),
        _DOCK_DAY_KEYS,
        "hour",
    )
    low, high = F.col("low"), F.col("high")
    return daily.select(
        *_DOCK_DAY_KEYS,
        "departures",
        "arrivals",
        net_flow.alias("net_flow"),
        F.greatest(-low["level"], F.lit(0)).alias("bikes_needed"),
        F.greatest(-high["level"], F.lit(0)).alias("slots_needed"),
        F.when(low["level"] < 0, low["time"]).alias("emptiest_at"),
        F.when(high["level"] < 0, high["time"]).alias("fullest_at"),
    )


def _merge_periods(periods: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Aggregate consecutive periods into one row per key. ``high.level`` is stored negated."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balance = F.zeroifnull(
        F.sum(F.col("arrivals") - F.col("departures")).over(preceding_window)
    )
    adjusted_extremes = (
        F.col(name).withField("level", F.col(name)["level"] + sign * F.col("opening"))
        for name, sign in (("low", 1), ("high", -1))
    )
    return (
        periods.withColumn("opening", opening_balance)
        .groupBy(*keys)
        .agg(F.sum("departures"), F.sum("arrivals"), *map(F.min, adjusted_extremes))
        .toDF(*keys, "departures", "arrivals", "low", "high")
    )
