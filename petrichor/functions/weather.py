"""Row-level weather and calendar expressions."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrichor.defaults import RAIN_THRESHOLD_MM

# Coefficients of the Magnus dew point approximation (Alduchov and Eskridge, 1996).
MAGNUS_SLOPE = 17.625
MAGNUS_OFFSET_C = 243.04

# Period of the seasonal cycle; not adjusted for leap years.
DAYS_PER_CYCLE = 365


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, because Spark sorts NaN above every number."""
    return F.expr(f"nanvl(`{name}`, NULL)")


def any_null(names: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in names))


def is_wet(precipitation: Column, threshold: float = RAIN_THRESHOLD_MM) -> Column:
    """Return whether precipitation strictly exceeds the threshold; null counts as dry."""
    return F.coalesce(precipitation > threshold, F.lit(False))


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the dew point in Celsius. Humidity is floored at 1% to keep its logarithm finite."""
    saturation = F.when(humidity < 1, 1.0).otherwise(humidity) / 100
    exponent = F.ln(saturation) + F.try_divide(
        MAGNUS_SLOPE * temperature, MAGNUS_OFFSET_C + temperature
    )
    return F.try_divide(MAGNUS_OFFSET_C * exponent, MAGNUS_SLOPE - exponent)


def calendar_features(day: Column) -> dict[str, Column]:
    """Return month, day of year and its cyclical encoding, which is continuous across years."""
    day_of_year = F.dayofyear(day)
    angle = math.tau * day_of_year / DAYS_PER_CYCLE
    return {
        "month": F.month(day),
        "day_of_year": day_of_year,
        "sin_doy": F.sin(angle),
        "cos_doy": F.cos(angle),
    }


def round_celsius(celsius: Column) -> Column:
    """Round Celsius to one decimal, then to an integer, rounding half to even."""
    return F.bround(F.bround(celsius, 1)).try_cast("int")


def to_rounded_fahrenheit(celsius: Column) -> Column:
    """Round Celsius to one decimal, then convert to integer Fahrenheit, rounding half to even."""
    return F.bround(F.bround(celsius, 1) * 9 / 5 + 32).try_cast("int")


def wrap_angle_difference(degrees: Column) -> Column:
    """Wrap a difference between bearings into [-180, 180) degrees."""
    return degrees - 360 * F.floor((degrees + 180) / 360)
