"""UTC date and time expressions, computed from epoch seconds to be independent of the session time zone."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column, built_once

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

_EPOCH_DAY = date(1970, 1, 1).toordinal()

# Matches exactly the feed's timestamp format, yyyy-MM-dd HH:mm:ss. Year 0000 is invalid.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def _interval_since_epoch(timestamp_ntz: Column) -> Column:
    return timestamp_ntz - F.lit("1970-01-01").cast("timestamp_ntz")


def ntz_to_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a ``timestamp_ntz`` value as a UTC timestamp."""
    return F.timestamp_seconds(
        _interval_since_epoch(as_column(timestamp_ntz)).cast("decimal(18,6)")
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse a string in the feed's format as a UTC timestamp, returning null for other formats and invalid dates.

    A regex check and a cast are much cheaper than parsing with a datetime pattern.
    """
    text = as_column(text)
    seconds = _interval_since_epoch(text.try_cast("timestamp_ntz")).cast("long")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), F.timestamp_seconds(seconds))


def format_time(time: ColumnOrName) -> Column:
    """Format a timestamp as a UTC string in the feed's format."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(time).cast("decimal(18,6)"))
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def time_slot(time: ColumnOrName, length_s: int, shift_s: int = 0) -> Column:
    """Return the index of the ``length_s``-second bucket containing ``time + shift_s``, counted from the Unix epoch."""
    return F.floor((F.unix_seconds(time) + shift_s) / length_s)


def slot_start(time: ColumnOrName, length_s: int) -> Column:
    """Round ``time`` down to a multiple of ``length_s`` seconds."""
    return F.timestamp_seconds(time_slot(time, length_s) * length_s)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(time, DAY_S).cast("int"))


def is_on_utc_dates(time: ColumnOrName, dates: Sequence[str | None]) -> Column:
    """Check whether a timestamp falls on one of the given yyyy-MM-dd dates. A None entry matches null timestamps.

    Includes a range predicate that can be pushed down to the Parquet scan to skip row groups.
    """
    time = as_column(time)
    epoch_days = [
        date.fromisoformat(date_str).toordinal() - _EPOCH_DAY
        for date_str in dates
        if date_str
    ]
    predicate = F.lit(False)
    if epoch_days:
        start, end = (
            F.timestamp_seconds(F.lit(day * DAY_S))
            for day in (min(epoch_days), max(epoch_days) + 1)
        )
        predicate = (
            (time >= start) & (time < end) & time_slot(time, DAY_S).isin(epoch_days)
        )
    return predicate | time.isNull() if None in dates else predicate


def epoch_hours_for_date(date_str: str) -> range:
    """Return the 24 hours of a yyyy-MM-dd date as hours since the Unix epoch."""
    first_hour = 24 * (date.fromisoformat(date_str).toordinal() - _EPOCH_DAY)
    return range(first_hour, first_hour + 24)


def is_in_epoch_hours(time: ColumnOrName, hours: Collection[int]) -> Column:
    """Check whether a timestamp is in the given epoch hours, using ranges so Parquet scans can skip row groups."""
    time = as_column(time)
    hour_set = set(hours)
    predicate = F.lit(False)
    bounds = [
        F.timestamp_seconds(F.lit(hour * HOUR_S))
        for hour in sorted(hour_set ^ {hour + 1 for hour in hour_set})
    ]
    for start, end in zip(bounds[::2], bounds[1::2]):
        predicate |= (time >= start) & (time < end)
    return predicate


def utc_hour(time: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return F.pmod(time_slot(time, HOUR_S), F.lit(24)).cast("int")


def is_weekend(time: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_date(time)) >= 5


@built_once
def position_day(time_zone: str = "UTC") -> Column:
    """Return ``data_posicao``, the date of the position timestamp in ``time_zone``."""
    time = F.col("timestamp_posicao")
    return utc_date(
        time if time_zone == "UTC" else F.from_utc_timestamp(time, time_zone)
    ).alias("data_posicao")


def format_position_date() -> Column:
    """Format ``data_posicao`` as a yyyy-MM-dd string for output. Jobs group by the date and format it afterwards."""
    return F.col("data_posicao").cast("string").alias("data_posicao")


@built_once
def ingestion_date() -> Column:
    """Return ``data_particao``, the row's ingestion date in UTC."""
    return utc_date("data_ingestao").alias("data_particao")
