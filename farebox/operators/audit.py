"""Load audits over raw trip batches: per-file counts, strays, copies, bad text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.conform import unreadable_text_columns
from farebox.operators.quality import Rule, passes
from farebox.schema import TRIP_COLUMNS, ColumnSpec

# Year and month folders of a landing path, e.g. year=2023/month=01/...
LANDING_MONTH_PATTERN = r"(?:^|/)year=(\d{4})/month=(\d{1,2})/"


#: Rows that are grouped by all their values in one task, on average.
ROWS = 250_000


def dealt_out(df: DataFrame, columns: Sequence[str], n_rows: int) -> DataFrame:
    """``df`` with equal rows of ``columns`` together, in more partitions the more rows there are.

    Grouping by ``columns`` then needs no further shuffle, and a task holds no more groups in memory on larger tables.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS)), *columns)


def file_row_counts(conformed: DataFrame, rules: Sequence[Rule], source: str = "source_file") -> DataFrame:
    """Per source file: raw rows, rows passing every rule, and the rest."""
    keep = passes(rules)
    return (
        conformed.groupBy(source)
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(keep).alias("clean_rows"))
        .withColumn("rejected_rows", F.col("raw_rows") - F.col("clean_rows"))
    )


def cross_month_rows(conformed: DataFrame, ts: str = "pickup_datetime", source: str = "source_file") -> DataFrame:
    """Rows whose pickup month differs from the month folder of their file, counted.

    One row per (file, pickup year, pickup month).  Rows without a pickup are
    left out; a file path without a month folder makes every pickup a stray.
    Rows are first counted per (file, pickup year, pickup month), so the file
    path is parsed once per group rather than once per row.
    """
    counted = (
        conformed.where(F.col(ts).isNotNull())
        .groupBy(source, F.year(ts).alias("pickup_year"), F.month(ts).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    file_year = F.regexp_extract(F.col(source), LANDING_MONTH_PATTERN, 1).try_cast("int")
    file_month = F.regexp_extract(F.col(source), LANDING_MONTH_PATTERN, 2).try_cast("int")
    same_month = F.col("pickup_year").eqNullSafe(file_year) & F.col("pickup_month").eqNullSafe(file_month)
    return counted.where(~same_month)


def compared(left: DataFrame, right: DataFrame, columns: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """Each distinct row of ``columns`` with its number in ``left``, in ``right``, and of one-to-one matches.

    NULL equals NULL and NaN equals NaN.  One aggregate compares both sides, so no key is joined.
    ``n_rows`` is the number of rows of both, or a bound; without it they are counted.
    """
    sides = [x.select(*columns, F.lit(a).alias("_left"), F.lit(1 - a).alias("_right")) for x, a in ((left, 1), (right, 0))]
    rows = sides[0].unionByName(sides[1])
    rows = dealt_out(rows, columns, rows.count() if n_rows is None else n_rows)
    counts = rows.groupBy(*columns).agg(F.sum("_left").alias("n_left"), F.sum("_right").alias("n_right"))
    return counts.withColumn("n_both", F.least("n_left", "n_right"))


def repeated_rows_by_file(raw: DataFrame, source: str = "source_file") -> DataFrame:
    """Per source file: rows, distinct rows (every column equal, NULL = NULL), repeats.

    The first aggregation groups identical rows and pre-aggregates map-side, so
    even a row copied millions of times reaches the shuffle once per task.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(source)
        .agg(F.sum("_copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("raw_rows") - F.col("distinct_rows"))
    )


def unreadable_datetimes(
    raw: DataFrame, columns: Sequence[ColumnSpec] = TRIP_COLUMNS, source: str = "source_file"
) -> DataFrame | None:
    """(source_file, column_name, raw_text, row_count) of date-time text that cannot be read.

    All text columns are checked in one pass over the batch.  Returns None when
    the batch stores no date-time as text.
    """
    probes = unreadable_text_columns(raw, columns)
    if not probes:
        return None
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), text.alias("raw_text"), (text.isNotNull() & parsed.isNull()).alias("bad"))
            for name, text, parsed in probes
        ]
    )
    return (
        raw.select(F.col(source), F.inline(cells))
        .where("bad")
        .groupBy(source, "column_name", "raw_text")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
