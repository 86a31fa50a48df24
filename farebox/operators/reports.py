"""Grouped reports over clean trips: counts, exact means, quantiles, previews.

Every report is a single ``groupBy`` whose aggregates (count, decimal sum,
non-NULL count) pre-aggregate map-side, so a hot key -- one month or one hour
holding a third of the rows -- costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.means import PARTS, exact_mean, exact_parts, float_mean, mean_from_parts


def row_count(df: DataFrame, alias: str = "total_records") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "trip_count") -> DataFrame:
    """Rows per group, ordered by the group keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)).orderBy(*keys)


def mean_by(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    alias: str,
    *,
    count_alias: str | None = None,
    exact: bool = True,
    scale: int = 2,
) -> DataFrame:
    """Mean of ``measure`` per group, rounded half up; optionally with the row count."""
    mean = (exact_mean if exact else float_mean)(measure, scale).alias(alias)
    aggs: list[Column] = [mean]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs).orderBy(*keys)


def means_by(
    df: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str]], count_alias: str = "trip_count"
) -> DataFrame:
    """Row count and several exact means per group; ``measures`` is (column, alias)."""
    aggs = [F.count(F.lit(1)).alias(count_alias)] + [exact_mean(m).alias(a) for m, a in measures]
    return df.groupBy(*keys).agg(*aggs).orderBy(*keys)


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Roll-up table: row count plus the exact-sum parts and value count of each measure.

    Coarser groupings and their exact means can be derived from it without
    reading the trips again (see :func:`mean_of_summary`).
    """
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    for m in measures:
        aggs += [part.alias(f"{name}_{m}") for name, part in zip(PARTS, exact_parts(m))]
    return df.groupBy(*keys).agg(*aggs)


def mean_of_summary(measure: str, scale: int = 2) -> Column:
    """Aggregate over :func:`summarize` rows: the exact mean of ``measure``."""
    return mean_from_parts(*[F.sum(f"{name}_{measure}") for name in PARTS], scale=scale)


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    quantiles: Sequence[tuple[float, str]],
    accuracy: int = 10_000,
    count_alias: str = "trip_count",
) -> DataFrame:
    """Row count and approximate quantiles (rank error about n / accuracy) per group.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the group's size.
    """
    qs = [q for q, _ in quantiles]
    approx = F.percentile_approx(F.col(measure), qs, accuracy)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias), approx.alias("_q"))
    return grouped.select(
        *keys, count_alias, *[F.col("_q")[i].cast("double").alias(a) for i, (_, a) in enumerate(quantiles)]
    ).orderBy(*keys)


def time_ranges_by(
    df: DataFrame, keys: Sequence[str], ts: str, first: str, last: str, count_alias: str = "trip_count"
) -> DataFrame:
    """Rows per group with the earliest and latest value of ``ts``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_alias), F.min(ts).alias(first), F.max(ts).alias(last))
        .orderBy(*keys)
    )


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` rows for a quick look: any rows, neither ordered nor sampled."""
    return df.limit(n)
