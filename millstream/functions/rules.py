"""Rules that tie readings to a machine's catalogue limits.

They restate how the event producer behaves, without its randomness, so that
reported data can be checked against it. A null or NaN reading trips and
changes nothing; unknown limits give a null status.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millstream.schemas import STATUS_ALERT, STATUS_FAILURE, STATUS_OK

# Readings above this share of a limit raise an alert.
WARN_RATIO = 0.9
# The producer never sends readings above this multiple of a limit.
HEADROOM = 1.3


def usable(reading: Column) -> Column:
    """True for a reading that is neither null nor NaN."""
    return reading.isNotNull() & ~F.isnan(reading)


def _above(reading: Column, limit: Column) -> Column:
    return F.coalesce(usable(reading) & (reading > limit), F.lit(False))


def classify_status(
    temperature: Column,
    vibration: Column,
    max_temperature: Column,
    max_vibration: Column,
    warn_ratio: float = WARN_RATIO,
) -> Column:
    """``FAILURE`` above a limit, ``ALERT`` above ``warn_ratio`` of one, else ``OK``.

    Comparisons are strict and energy plays no part. Null when either limit is
    unknown.
    """
    failure = _above(temperature, max_temperature) | _above(vibration, max_vibration)
    alert = _above(temperature, max_temperature * F.lit(warn_ratio)) | _above(
        vibration, max_vibration * F.lit(warn_ratio)
    )
    return (
        F.when(max_temperature.isNull() | max_vibration.isNull(), F.lit(None).cast("string"))
        .when(failure, F.lit(STATUS_FAILURE))
        .when(alert, F.lit(STATUS_ALERT))
        .otherwise(F.lit(STATUS_OK))
    )


def clamp_reading(reading: Column, limit: Column, headroom: float = HEADROOM) -> Column:
    """Bound a reading to ``[0, headroom * limit]``; null, NaN or no limit leave it as is."""
    bounded = F.greatest(F.lit(0.0), F.least(reading, limit * F.lit(headroom)))
    return F.when(usable(reading) & limit.isNotNull() & ~F.isnan(limit), bounded).otherwise(
        reading
    )


def round_reading(reading: Column, scale: int = 2) -> Column:
    """Round a reading to ``scale`` decimals; null stays null and NaN stays NaN."""
    return F.when(usable(reading), F.round(reading, scale)).otherwise(reading)


def gate_production(status: Column, production_count: Column) -> Column:
    """Production counts only while the status is exactly ``OK``; otherwise 0."""
    return F.when(status == F.lit(STATUS_OK), production_count).otherwise(F.lit(0)).cast("int")
