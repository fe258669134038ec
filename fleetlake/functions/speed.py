"""Exact speed statistics.

Floating-point sums depend on row order, so a mean rounded to two decimal places can vary between runs.
Published speeds are therefore summed as fixed-point integers (millionths of km/h) and rounded half away from
zero using integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import built_once

# A bus at or below this speed, in km/h, is considered stopped.
STOPPED_SPEED_THRESHOLD = 3.0

_MILLION = 1_000_000
_LOW_BITS = 16


def is_stopped() -> Column:
    """Check whether the bus is stopped. Negative speeds are sensor codes and do not count as stopped."""
    return F.col("velocidade").between(0, STOPPED_SPEED_THRESHOLD)


def _to_millionths(speed: Column) -> Column:
    """Convert a speed to integer millionths. Only very large values and near ties need the slow decimal cast."""
    scaled = speed * _MILLION
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.49) & (F.abs(scaled) < 1e12)
    decimal_fallback = (speed.try_cast("decimal(18,6)") * _MILLION).cast("long")
    return F.when(use_fast_path, rounded.cast("long")).otherwise(decimal_fallback)


@built_once
def speed_total(speed: str = "velocidade") -> Column:
    """Return an aggregate for the exact sum of speeds in millionths. Group totals can be re-aggregated.

    The high and low bits are summed separately as two bigints. This cannot overflow on 10^14 rows and is several
    times faster than a high-precision decimal sum.
    """
    millionths = _to_millionths(F.col(speed))
    high_sum = F.sum(F.shiftright(millionths, _LOW_BITS))
    low_sum = F.sum(millionths.bitwiseAND(2**_LOW_BITS - 1))
    return (high_sum.cast("decimal(20,0)") * 2**_LOW_BITS + low_sum).cast(
        "decimal(26,0)"
    )


def mean_speed_from_total(total: Column, row_count: Column) -> Column:
    """Compute the mean speed from a ``speed_total`` and a row count, rounded to two decimal places."""
    divisor = row_count * (_MILLION // 100)
    hundredths = F.call_function("div", 2 * F.abs(total) + divisor, 2 * divisor)
    return F.when(total < 0, -hundredths).otherwise(hundredths) / 100


@built_once
def mean_speed(speed: str = "velocidade") -> Column:
    """Return an aggregate for the mean speed, rounded to two decimal places and independent of row order."""
    return mean_speed_from_total(speed_total(speed), F.count(speed))


def round_speed(speed: Column) -> Column:
    """Round a speed to two decimal places after casting it to a decimal with scale 6."""
    return F.coalesce(F.round(speed.try_cast("decimal(37,6)"), 2).cast("double"), speed)
