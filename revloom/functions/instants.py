"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    make_timestamp_ltz,
    trunc,
    unix_micros,
)

from revloom.functions.expressions import ColumnOrName, as_column, floor_div

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 86_400


def period_index(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return floor_div(unix_micros(ts), period_seconds * MICROS_PER_SECOND)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of the UTC calendar month."""
    return trunc(utc_date(ts), "month")


def month_bitmask(month: ColumnOrName) -> Column:
    """Aggregate month numbers into a bitmask where bit m represents month m."""
    return bit_or(call_function("shiftleft", lit(1), as_column(month)))


def revision_year(ts: ColumnOrName = "ts", zone: str = "UTC") -> Column:
    """Return the timestamp's calendar year in ``zone``."""
    return F.year(utc_date(ts if zone == "UTC" else from_utc_timestamp(ts, zone)))


def year_start(year: int, zone: str = "UTC") -> Column:
    """Return the timestamp at which ``year`` starts in ``zone``."""
    return make_timestamp_ltz(*map(lit, (year, 1, 1, 0, 0, 0, zone)))


def in_year(ts: ColumnOrName, year: int, zone: str = "UTC") -> Column:
    """Check whether ``ts`` falls within ``year`` in ``zone``.

    Uses a range comparison to allow Parquet predicate pushdown.
    """
    ts = as_column(ts)
    return (ts >= year_start(year, zone)) & (ts < year_start(year + 1, zone))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)
