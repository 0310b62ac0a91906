"""Weather expressions for parsing readings, metric conversion and apparent temperature."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

KILOMETRES_PER_MILE = 1.60934


class QualityFlag(IntEnum):
    """How an hour's weather was observed or imputed, from highest to lowest quality."""

    OBSERVED = 0
    INTERPOLATED = 1
    CARRIED = 2
    MEDIAN_OR_ZERO = 3


def reading(text: Column) -> Column:
    """Strip quality markers and parse a reading as a double (``46s`` is 46); null if invalid."""
    return F.regexp_replace(text, r"[^0-9.\-]", "").try_cast("double")


def celsius(fahrenheit: Column) -> Column:
    """Convert to Celsius. Dividing last keeps 50, 68 and 86 °F exactly on the band edges."""
    return (fahrenheit - 32) * 5 / 9


def kilometres_per_hour(miles_per_hour: Column) -> Column:
    """Convert a speed from mph to km/h."""
    return miles_per_hour * KILOMETRES_PER_MILE


def apparent_temperature(
    temp: Column, relative_humidity: Column, wind_speed: Column
) -> Column:
    """Compute Steadman's apparent temperature in °C.

    Wind speed is in km/h although the published coefficient assumes m/s. The result is lower than
    a standard "feels like" temperature, but matches the historical data and trained models.
    """
    vapour_hpa = (
        relative_humidity
        / 100
        * 6.105
        * F.exp(F.try_divide(17.27 * temp, 237.7 + temp))
    )
    return temp + 0.33 * vapour_hpa - 0.70 * wind_speed - 4
