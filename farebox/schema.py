"""Column presets and the period type shared by the trip jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One conformed column: where it comes from and what it becomes."""

    source: str
    target: str
    kind: str  # "int", "double" or "wallclock"


# Raw taxi columns the cleaning job needs, with their standard names and types.
TRIP_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("VendorID", "vendor_id", "int"),
    ColumnSpec("passenger_count", "passenger_count", "double"),
    ColumnSpec("total_amount", "total_amount", "double"),
    ColumnSpec("tpep_pickup_datetime", "pickup_datetime", "wallclock"),
    ColumnSpec("tpep_dropoff_datetime", "dropoff_datetime", "wallclock"),
)

CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
    ]
)

# Column order of the consumption table as documented for its users.
CLEAN_COLUMNS: tuple[str, ...] = (
    "vendor_id",
    "passenger_count",
    "total_amount",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_year",
    "trip_month",
    "pickup_hour",
)

TABLE_SCHEMA = T.StructType(
    list(CONFORMED_SCHEMA.fields)
    + [
        T.StructField("trip_year", T.IntegerType()),
        T.StructField("trip_month", T.IntegerType()),
        T.StructField("pickup_hour", T.IntegerType()),
    ]
)

PARTITION_KEYS: tuple[str, ...] = ("trip_year", "trip_month")

# Name under which SQL users reach the trip table.
TABLE_NAME = "yellow_taxi_trips"


@dataclass(frozen=True)
class Period:
    """A half-open range of whole days ``[start, end)`` of pickup wall-clock time."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty period [{self.start}, {self.end})")

    @classmethod
    def months(cls, year: int, first: int, last: int) -> "Period":
        """Months ``first`` to ``last`` of ``year``, both included."""
        end = dt.date(year + 1, 1, 1) if last == 12 else dt.date(year, last + 1, 1)
        return cls(dt.date(year, first, 1), end)

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        return cls.months(year, month, month)

    @property
    def start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.start, dt.time())

    @property
    def end_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.end, dt.time())

    def year_months(self) -> list[tuple[int, int]]:
        """Every (year, month) the period touches."""
        out = []
        y, m = self.start.year, self.start.month
        while dt.date(y, m, 1) < self.end:
            out.append((y, m))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


# The load period of the cleaning job: January to May 2023.
DEFAULT_PERIOD = Period(dt.date(2023, 1, 1), dt.date(2023, 6, 1))
