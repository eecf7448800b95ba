"""Date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})"


def time_slot(micros_expr: str, slot_micros: int) -> Column:
    """Return the index of the ``slot_micros``-wide time bucket containing a Unix timestamp in microseconds."""
    return F.expr(
        f"({micros_expr} - pmod({micros_expr}, {slot_micros})) div {slot_micros}"
    )


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_day = time_slot(
        f"unix_micros({col_name})", SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return F.date_from_unix_date(epoch_day.cast("int"))


def year_month(col_name: str) -> Column:
    """Return a date's month as an integer like 202303, or 0 if null. Used as the partition key of stored tables."""
    return F.expr(f"coalesce(year({col_name}) * 100 + month({col_name}), 0)")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid dates or other formats."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a signed ``HH:mm`` offset, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp"))
