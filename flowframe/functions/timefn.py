"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000


def hour_of_day_utc(epoch_ms: Column) -> Column:
    """Hour (0-23, UTC) of an epoch-millisecond value, by integer arithmetic."""
    return F.pmod(F.floor(epoch_ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounding toward negative infinity."""
    return F.unix_seconds(ts)


def floor_to(value: Column, size: int) -> Column:
    """Start of the epoch-aligned bucket of ``size`` containing ``value`` (integers)."""
    return value - F.pmod(value, F.lit(size))
