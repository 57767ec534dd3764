"""Date bucketing that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotlex.functions.numbers import floor_div

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's week in UTC."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def decade_of(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))
