"""Display labels and bands shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions.columns import first_match, lookup

# Labels for the days of the week (Monday is 0) and for weather quality flags 0 to 3.
DAY_LABELS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
FLAG_LABELS = ("Observed", "Interpolated", "Forward/Backward Fill", "Median Fill")

# Day part labels, in display order.
DAY_PART_LABELS = {
    "morning_rush": "Morning Rush",
    "midday": "Midday",
    "evening_rush": "Evening Rush",
    "night": "Night",
}

# Temperature band boundaries in °C, and the band labels for each report type.
BAND_EDGES = (0, 10, 20, 30)
EXPLORATION_BANDS = ("<0C", "0-10C", "10-20C", "20-30C", ">=30C")
ANALYSIS_BANDS = ("< 0 C", "0–10 C", "10–20 C", "20–30 C", ">= 30 C")
DASHBOARD_BANDS = ("< 0°C", "0–10°C", "10–20°C", "20–30°C", "≥ 30°C")

# Exploration reports exclude temperatures outside this range.
EXPLORATION_LIMITS = (-50, 60)


def day_label(day_of_week: Column) -> Column:
    """Map a day number to its label (``Mon`` to ``Sun``), or null if unknown."""
    return lookup(day_of_week, dict(enumerate(DAY_LABELS)))


def flag_label(flag: Column) -> Column:
    """Map a weather quality flag to its label, or null if unknown."""
    return lookup(flag, dict(enumerate(FLAG_LABELS)))


def weekend_label(is_weekend: Column) -> Column:
    """Map a numeric or boolean flag to ``Weekend`` or ``Weekday``."""
    return F.when(is_weekend.cast("boolean"), "Weekend").otherwise("Weekday")


def temperature_band(temp: Column, labels: Sequence[str]) -> Column:
    """Bin a temperature into left-closed bands. Nulls fall into the open-ended top band."""
    return first_match(zip((temp < edge for edge in BAND_EDGES), labels), labels[-1])


def right_closed_band(temp: Column) -> Column:
    """Bin a temperature into right-closed bands, returning null if missing or out of range."""
    min_temp, max_temp = EXPLORATION_LIMITS
    cases = zip((temp <= edge for edge in (*BAND_EDGES, max_temp)), EXPLORATION_BANDS)
    return F.when(temp > min_temp, first_match(cases))


def bin_floor(value: Column, width: int) -> Column:
    """Return the lower edge of the value's bin, anchored at 0 (-9.4 maps to -10 at width 5)."""
    return F.floor(value / width) * width
