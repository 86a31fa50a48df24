"""Looking at a lake before and after a load: profiles of raw files, and the stored table against them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.audit import compared
from farebox.operators.conform import union_batches
from farebox.plans.lake import RAW_TABLES, RESENT_TABLE, LakeFolder
from farebox.plans.table_build import LANDED_TRIPS_CHECK_SQL, landed_rows, year_of
from farebox.plans.trips import clean_batches
from farebox.schema import CLEAN_COLUMNS, DEFAULT_PERIOD, PARTITION_KEYS, Period
from farebox.sources import landing


#: Rows whose values are first counted together, on average.
ROWS = 500_000


def column_profile(raw: DataFrame, source: str = "source_file") -> DataFrame:
    """Per file and column of ``raw``: its type, rows, NULLs, distinct values and range of numbers.

    Values are first counted by file, column and value, so a value that fills a column reaches
    the shuffle once per task.  The rows are dealt out evenly before, so that a task holds no more values
    on larger files.  NaN is the largest number, and -0.0 equals 0.0.
    """

    fields = [field for field in raw.schema if field.name != source]
    own = [x.dataType if isinstance(x.dataType, T.NumericType | T.TimestampNTZType) else T.StringType() for x in fields]
    kinds = list(dict.fromkeys(own))

    def cell(number: int) -> Column:
        value = raw[fields[number].name].cast(own[number])
        if isinstance(own[number], T.FractionalType):
            value = value + F.lit(0.0).cast(own[number])  # turns -0.0 into 0.0
        values = [(value if kind == own[number] else F.lit(None).cast(kind)).alias(f"value_{i}") for i, kind in enumerate(kinds)]
        return F.struct(F.lit(number).alias("column"), *values)

    parts = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // ROWS))
    rows = raw.withColumn("_row", F.monotonically_increasing_id()).repartition(parts, "_row").drop("_row")
    cells = rows.select(source, F.inline(F.array(*[cell(number) for number in range(len(fields))])))
    # Every value is counted in its own type, which is cheaper than as text.
    values = cells.groupBy(source, "column", *[f"value_{i}" for i in range(len(kinds))]).agg(F.count("*").alias("n"))
    numbers = [F.col(f"value_{i}").cast("double") for i, kind in enumerate(kinds) if isinstance(kind, T.NumericType)]
    is_null = reduce(and_, [F.col(f"value_{i}").isNull() for i in range(len(kinds))])
    names = F.array(*[F.struct(F.lit(x.name.lower()).alias("name"), F.lit(x.dataType.simpleString()).alias("type")) for x in fields])
    values = values.select(source, "column", "n", is_null.alias("is_null"), F.coalesce(*numbers, F.lit(None).cast("double")).alias("number"))
    profile = values.groupBy(source, "column").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("is_null"), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    named = profile.withColumn("_names", names[F.col("column")])
    figures = ("row_count", "null_count", "distinct_count", "min_value", "max_value")
    return named.select(source, F.col("_names.name").alias("column_name"), F.col("_names.type").alias("data_type"), *figures)


def reconciled(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per partition: trips of ``expected`` that ``stored`` lacks, and trips that only it has; repeats count."""
    trips = compared(expected, stored, CLEAN_COLUMNS).groupBy(*PARTITION_KEYS)
    return trips.agg(
        F.sum("n_left").alias("expected_trips"),
        F.sum("n_right").alias("stored_trips"),
        F.sum("n_both").alias("matching_trips"),
        F.sum(F.col("n_left") - F.col("n_both")).alias("missing_trips"),
        F.sum(F.col("n_right") - F.col("n_both")).alias("surplus_trips"),
    )


# Jobs over a lake folder --------------------------------------------------


def profile_raw_files(spark: SparkSession, lake_dir: str, tables: Sequence[str] = (*RAW_TABLES, RESENT_TABLE)) -> DataFrame:
    """Every column of every raw file, to spot drifting types and bad data before a load."""
    lake = LakeFolder(lake_dir)
    return union_batches(
        column_profile(spark.read.parquet(lake.path(name))).select(F.lit(name).alias("table_name"), "*") for name in tables
    )


def reconcile_trip_table(spark: SparkSession, lake_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The stored table against the landed files it should hold, per partition of the period."""
    lake, year = LakeFolder(lake_dir), year_of(period)
    files = landing.parquet_inventory(lake.listing(spark), year)
    expected = clean_batches(landed_rows(lake.raw_batches(spark), files), period)
    months = [month for _, month in period.year_months()]
    stored = lake.trips(spark).where((F.col("trip_year") == year) & F.col("trip_month").isin(months))
    return reconciled(expected, stored)


# DuckDB cross-checks ------------------------------------------------------

RECONCILED_TABLE_CHECK_SQL = f"""
WITH sides AS (
  SELECT {", ".join(CLEAN_COLUMNS)}, 1 AS expected, 0 AS stored FROM ({LANDED_TRIPS_CHECK_SQL})
  UNION ALL
  SELECT {", ".join(CLEAN_COLUMNS)}, 0, 1 FROM trip_table WHERE trip_year = 2023 AND trip_month BETWEEN 1 AND 5
),
trips AS (SELECT {", ".join(CLEAN_COLUMNS)}, sum(expected) AS e, sum(stored) AS s FROM sides GROUP BY ALL)
SELECT trip_year, trip_month, CAST(sum(e) AS BIGINT) AS expected_trips, CAST(sum(s) AS BIGINT) AS stored_trips,
       CAST(sum(least(e, s)) AS BIGINT) AS matching_trips, CAST(sum(e - least(e, s)) AS BIGINT) AS missing_trips,
       CAST(sum(s - least(e, s)) AS BIGINT) AS surplus_trips
FROM trips GROUP BY ALL
"""
