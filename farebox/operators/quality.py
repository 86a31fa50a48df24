"""The data-quality rules of the cleaning job, and reports over them.

A :class:`Rule` carries two forms of the same test: ``fails`` is true exactly
for rows that break it (never NULL, so it can be counted), and ``keeps`` is its
negation written so that Spark can push it into the Parquet scan.  A NULL value
fails only the rule that requires the value; range rules ignore NULLs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schema import DEFAULT_PERIOD, Period


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Column
    keeps: Column


def required(column: str, name: str | None = None) -> Rule:
    """Rule: the column must not be NULL."""
    c = F.col(column)
    return Rule(name or f"{column}_not_null", c.isNull(), c.isNotNull())


def non_negative(column: str, name: str | None = None) -> Rule:
    """Rule: the column must not be below 0 (NULL is left to :func:`required`)."""
    c = F.col(column)
    return Rule(name or f"{column}_non_negative", F.coalesce(c < 0, F.lit(False)), c.isNull() | (c >= 0))


def in_period(column: str, period: Period, name: str | None = None) -> Rule:
    """Rule: a present value must lie in the half-open period (NULL is left to :func:`required`)."""
    c = F.col(column)
    start, end = wallclock_literal(period.start_ts), wallclock_literal(period.end_ts)
    inside = (c >= start) & (c < end)
    return Rule(name or f"{column}_in_period", c.isNotNull() & ~inside, c.isNull() | inside)


def trip_rules(period: Period = DEFAULT_PERIOD) -> list[Rule]:
    """The seven rules of the trip cleaning job, in reporting order."""
    return [
        required("pickup_datetime", "pickup_not_null"),
        required("dropoff_datetime", "dropoff_not_null"),
        required("passenger_count"),
        required("total_amount"),
        non_negative("passenger_count"),
        non_negative("total_amount"),
        in_period("pickup_datetime", period, "pickup_in_period"),
    ]


def rule_names(rules: Sequence[Rule]) -> list[str]:
    """The rules' names, in order."""
    return [r.name for r in rules]


def passes(rules: Sequence[Rule]) -> Column:
    """True for rows that break none of ``rules``."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.keeps
    return cond


def keep_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that break no rule; each rule is a separate, pushable conjunct."""
    for r in rules:
        df = df.where(r.keeps)
    return df


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row breaks, sorted ascending, no repeats."""
    return F.array_sort(F.array_compact(F.array(*[F.when(r.fails, F.lit(r.name)) for r in rules])))


def rejected(df: DataFrame, rules: Sequence[Rule], alias: str = "failed_rules") -> DataFrame:
    """Rows breaking at least one rule, with the names of the rules they break."""
    any_failure = F.lit(False)
    for r in rules:
        any_failure = any_failure | r.fails
    return df.where(any_failure).withColumn(alias, failed_rules(rules))


def unpivot_counts(df: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into (label, value) rows, in ``names`` order."""
    return df.unpivot([], list(names), label, value)


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row, one bigint column per rule: rows breaking it."""
    return df.agg(*[F.count_if(r.fails).alias(r.name) for r in rules])


def quality_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(rule, failed_rows) per rule, zero included; one scan, one tiny shuffle."""
    return unpivot_counts(count_failures(df, rules), rule_names(rules), "rule", "failed_rows")


def trip_anomalies() -> list[tuple[str, Column]]:
    """Checks for kept trips that pass every rule but still look wrong."""
    return [
        ("null_vendor", F.col("vendor_id").isNull()),
        ("dropoff_before_pickup", F.coalesce(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit(False))),
        ("zero_passengers", F.coalesce(F.col("passenger_count") == 0, F.lit(False))),
        ("zero_amount", F.coalesce(F.col("total_amount") == 0, F.lit(False))),
    ]


def anomaly_report(clean: DataFrame) -> DataFrame:
    """(anomaly, kept_rows) over clean trips."""
    checks = trip_anomalies()
    counts = clean.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
    return unpivot_counts(counts, [n for n, _ in checks], "anomaly", "kept_rows")


def wallclock_literal(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session and Python time zones."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
