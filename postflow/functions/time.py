"""Time rules of the post stream: event time from epoch milliseconds, and text epoch conversion.

Both divide by 1000 toward zero (``floor`` would turn -1.5 into -2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC, the range a Spark
# timestamp holds. Creation times outside it give a null event time instead of failing the job.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

# An optional sign and 1 to 21 ASCII digits, nothing else (\z: no trailing line break either).
EPOCH_TEXT_PATTERN = r"^[+-]?[0-9]{1,21}\z"

# SQL text of the epoch conversion over a text argument named ``s``.
EPOCH_SECONDS_SQL = (
    r"CASE WHEN s RLIKE r'^[+-]?[0-9]{1,21}\z' "
    "THEN CAST(CAST(s AS DECIMAL(38,0)) / 1000 AS BIGINT) END"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div_1000_toward_zero(value: Column) -> Column:
    """Decimal division toward zero, for text values that may exceed the long range."""
    return (value / F.lit(1000).cast("decimal(4,0)")).cast("long")


def whole_seconds(ms: Column) -> Column:
    """Epoch milliseconds divided by 1000 toward zero, as a long.

    The remainder keeps the sign of ``ms``, so subtracting it truncates toward zero, and the
    difference is an exact multiple of 1000. The division is exact for every instant a
    timestamp can hold (|ms| < 2^53); larger inputs stay far outside that range.
    """
    return ((ms - ms % 1000) / 1000).cast("long")


def event_time(created_at_ms: Column | str) -> Column:
    """Event-time timestamp of a creation time in epoch milliseconds.

    Milliseconds are dropped toward zero (-1500 gives 1969-12-31 23:59:59). The conversion is
    numeric, so the instant does not depend on the session time zone. Null for null input and
    for instants outside years 1 to 9999.
    """
    seconds = whole_seconds(_col(created_at_ms).cast("long"))
    return F.when(
        seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), F.timestamp_seconds(seconds)
    )


def epoch_seconds(text: Column | str) -> Column:
    """Whole epoch seconds of a text epoch-millisecond value, or null for anything but an integer.

    The text must be an optional sign and 1 to 21 ASCII digits; it is read as a decimal integer
    and divided by 1000 toward zero ('-1500' gives -1, '+3000' gives 3). The pattern check runs
    first, so a decimal cast never rounds text such as '1999.5'.
    """
    s = _col(text)
    return F.when(
        s.rlike(EPOCH_TEXT_PATTERN), _div_1000_toward_zero(s.cast("decimal(38,0)"))
    )
