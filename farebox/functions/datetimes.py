"""Reading wall-clock date-times from raw columns of any supported type.

Trip files store meter times either as zoneless timestamps or, in files whose
types drifted, as text.  Text is accepted only in one layout -- an ISO date, a
space or ``T``, a time of day and an optional fraction of up to six digits,
surrounded by optional white space -- and only when it names a real date-time.
Everything else becomes NULL so that the required-value rules reject the row.
All work stays in JVM expressions: one regex match guards a ``try_cast``,
which accepts exactly the guarded layout (a space or ``T``, surrounding white
space trimmed) and rejects impossible dates and times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted date-time text: date, 'T' or one space, time, optional 1-6 digit fraction.
WALLCLOCK_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)\s*$"


def parse_wallclock_text(text: Column) -> Column:
    """Text to ``timestamp_ntz``; NULL unless the layout matches and the date-time exists."""
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def to_wallclock(column: Column, data_type: T.DataType) -> Column:
    """A raw column of ``data_type`` as a zoneless wall-clock timestamp."""
    if isinstance(data_type, T.StringType):
        return parse_wallclock_text(column)
    if isinstance(data_type, T.TimestampNTZType):
        return column
    if isinstance(data_type, (T.TimestampType, T.DateType)):
        # Zoned values are read in the session time zone.
        return column.cast("timestamp_ntz")
    if isinstance(data_type, T.NullType):
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(data_type, T.NumericType):
        # Seconds since 1970-01-01 00:00:00 on the same wall clock.
        start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return start + F.make_dt_interval(secs=column.try_cast("decimal(18,6)"))
    raise TypeError(f"cannot read a date-time from a column of type {data_type.simpleString()}")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, month and hour of a pickup time, as the trip table stores them."""
    return {"trip_year": F.year(ts), "trip_month": F.month(ts), "pickup_hour": F.hour(ts)}


def micros_since(ts: Column, start: dt.date) -> Column:
    """Microseconds on the wall clock from midnight of ``start`` to a ``timestamp_ntz``, in any session time zone."""
    origin = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    return ((ts - origin).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
