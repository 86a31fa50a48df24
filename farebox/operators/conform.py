"""Projecting raw trip batches onto the standard columns.

A batch is a DataFrame whose rows share one physical schema, e.g. all files of
a month whose column types agree.  Each batch is conformed under its own types
and the conformed batches are combined by name, so files whose types drift
(bigint against double, text against timestamp) never meet in one scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.datetimes import calendar_columns, to_wallclock
from farebox.schema import TRIP_COLUMNS, ColumnSpec


class MissingColumnError(ValueError):
    """A batch lacks a column the conformed schema needs."""


def resolve(schema: T.StructType, name: str) -> T.StructField:
    """The field called ``name``, matched exactly first and then ignoring case."""
    for field in schema.fields:
        if field.name == name:
            return field
    matches = [f for f in schema.fields if f.name.lower() == name.lower()]
    if len(matches) == 1:
        return matches[0]
    if matches:
        raise MissingColumnError(f"column {name!r} is ambiguous: {[f.name for f in matches]}")
    raise MissingColumnError(f"required column {name!r} is missing; found {schema.fieldNames()}")


def conformed_column(df: DataFrame, spec: ColumnSpec) -> Column:
    """The column of ``spec`` read from ``df`` under its standard name and type."""
    field = resolve(df.schema, spec.source)
    raw = df[field.name]
    if spec.kind == "int":
        value = raw.try_cast("int")
    elif spec.kind == "double":
        value = raw.try_cast("double")
    elif spec.kind == "wallclock":
        value = to_wallclock(raw, field.dataType)
    else:
        raise ValueError(f"unknown column kind {spec.kind!r}")
    return value.alias(spec.target)


def conform(
    df: DataFrame,
    columns: Sequence[ColumnSpec] = TRIP_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` under their standard names and types, plus ``keep`` as is.

    No row is dropped: unreadable values become NULL.  A missing column raises
    :class:`MissingColumnError` whatever the case of its name.

    Date-time text is parsed in a generator of one row.  Filters on its output stay
    above it, so each text is parsed once, not again in every condition that uses it.
    """
    values = {spec.target: conformed_column(df, spec) for spec in columns}
    kept = {k: df[resolve(df.schema, k).name].alias(k) for k in keep}
    parsed = [x.target for x in columns if x.kind == "wallclock" and _is_text(resolve(df.schema, x.source))]
    if not parsed:
        return df.select(*values.values(), *kept.values())
    others = [value for name, value in (values | kept).items() if name not in parsed]
    rows = df.select(*others, F.inline(F.array(F.struct(*[values[name] for name in parsed]))))
    return rows.select(*values, *kept)


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def unreadable_text_columns(
    df: DataFrame, columns: Sequence[ColumnSpec] = TRIP_COLUMNS
) -> list[tuple[str, Column, Column]]:
    """(raw name, raw text, parsed value) for each date-time column stored as text."""
    out = []
    for spec in columns:
        if spec.kind != "wallclock":
            continue
        field = resolve(df.schema, spec.source)
        if _is_text(field):
            raw = df[field.name]
            out.append((field.name, raw, to_wallclock(raw, field.dataType)))
    return out


def first_unreadable(
    batches: Iterable[DataFrame], columns: Sequence[ColumnSpec] = TRIP_COLUMNS
) -> tuple[str, str] | None:
    """One (column, text) whose non-NULL date-time text cannot be read, if any.

    Used by strict loads, which must fail before writing anything.  Only the
    text columns are scanned, and the scan stops at the first offending value.
    """
    probes = []
    for df in batches:
        for name, raw, parsed in unreadable_text_columns(df, columns):
            probes.append(
                df.where(raw.isNotNull() & parsed.isNull()).select(
                    F.lit(name).alias("column_name"), raw.alias("raw_text")
                )
            )
    if not probes:
        return None
    found = reduce(DataFrame.unionByName, probes).take(1)
    return (found[0]["column_name"], found[0]["raw_text"]) if found else None


def with_calendar(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Add trip_year, trip_month and pickup_hour of ``ts``."""
    return df.withColumns(calendar_columns(F.col(ts)))


def union_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; every frame must have the same columns."""
    frames = list(frames)
    if not frames:
        raise ValueError("no batches to combine")
    return reduce(DataFrame.unionByName, frames)
