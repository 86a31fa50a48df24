import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from farebox.functions.datetimes import parse_wallclock_text, to_wallclock
from farebox.functions.means import exact_mean, float_mean
from farebox.schema import Period


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-05-10 08:00:00", dt.datetime(2023, 5, 10, 8)),
        ("2023-05-10T08:00:00", dt.datetime(2023, 5, 10, 8)),
        ("  2023-05-10 08:00:00  ", dt.datetime(2023, 5, 10, 8)),
        ("2023-05-10 08:00:00.000000", dt.datetime(2023, 5, 10, 8)),
        ("2023-05-10 08:00:00.5", dt.datetime(2023, 5, 10, 8, 0, 0, 500000)),
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2023-02-29 10:00:00", None),
        ("2023-13-01 10:00:00", None),
        ("2023-01-01 24:00:00", None),
        ("2023-01-01 10:60:00", None),
        ("2023-01-01 10:00:00.1234567", None),
        ("2023-01-01", None),
        ("05/10/2023 08:00:00", None),
        ("1683705600", None),
        ("N/A", None),
        ("-", None),
        ("", None),
        ("2023-05-10  08:00:00", None),
        ("\x0b\f\r2023-05-10 08:00:00\t\n", dt.datetime(2023, 5, 10, 8)),
        ("2023-05-10 08:00:00Z", None),
        ("2023-05-10 08:00:00+01:00", None),
        ("+2023-05-10 08:00:00", None),
        (None, None),
    ],
)
def test_wallclock_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_wallclock_text(F.col("s"))).first()[0] == expected


def test_wallclock_text_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2023-03-12 02:30:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(parse_wallclock_text(F.col("s")).alias("t")).select(F.hour("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == 2


def test_exact_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(1.00,), (1.01,)], "x double")
    assert df.agg(exact_mean("x")).first()[0] == 1.01
    ties = spark.createDataFrame([(1.005,), (2.675,)], "x double")
    assert ties.agg(exact_mean("x", 3)).first()[0] == 1.84
    assert spark.createDataFrame([(2.675,)], "x double").agg(exact_mean("x")).first()[0] == 2.68


def test_exact_mean_skips_null_only(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "x double")
    assert df.agg(exact_mean("x")).first()[0] == 2.0
    with_nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert math.isnan(with_nan.agg(exact_mean("x")).first()[0])
    assert spark.createDataFrame([(None,)], "x double").agg(exact_mean("x")).first()[0] is None


def test_float_mean_is_close_to_exact(spark):
    rows = [(v / 100.0,) for v in range(0, 100_001, 37)]
    df = spark.createDataFrame(rows, "x double")
    exact, fast = df.agg(exact_mean("x"), float_mean("x")).first()
    assert abs(exact - fast) <= 0.01


def test_period_months():
    p = Period.months(2023, 1, 5)
    assert (p.start, p.end) == (dt.date(2023, 1, 1), dt.date(2023, 6, 1))
    assert p.year_months() == [(2023, m) for m in range(1, 6)]
    assert Period.month(2023, 12).end == dt.date(2024, 1, 1)
    with pytest.raises(ValueError):
        Period(dt.date(2023, 2, 1), dt.date(2023, 1, 1))


def test_exact_mean_signs_and_scales(spark):
    def mean(values, scale=2):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        return df.agg(exact_mean("x", scale)).first()[0]

    assert mean([-1.005]) == -1.01
    assert mean([-1.004]) == -1.0
    assert mean([0.000001, 0.000001, 0.000002], 6) == 0.000001
    assert mean([1.0, 2.0], 0) == 2.0
    assert mean([999_999_999.99, 0.01]) == 500_000_000.0
    assert mean([10.0, 2e12]) == 1000000000005.0
    assert mean([float("inf"), 3.0]) == float("inf")


def test_exact_mean_sql_matches_dataframe(spark):
    import random

    from farebox.functions.means import EXACT_MEAN_SQL

    rnd = random.Random(5)
    rows = [(k % 4, None if k % 11 == 0 else round(rnd.uniform(-50, 500), rnd.choice([0, 1, 2]))) for k in range(3000)]
    rows += [(4, 10.0), (4, 2e12), (5, None)]
    df = spark.createDataFrame(rows, "k int, x double")
    df.createOrReplaceTempView("mean_input")
    via_sql = dict(spark.sql(f"SELECT k, {EXACT_MEAN_SQL.format(x='x')} FROM mean_input GROUP BY k").collect())
    via_df = dict(df.groupBy("k").agg(exact_mean("x")).collect())
    assert via_sql == via_df
    assert via_df[4] == 1000000000005.0 and via_df[5] is None
    from decimal import ROUND_HALF_UP, Decimal

    for k in range(4):
        vals = [Decimal(repr(x)) for kk, x in rows if kk == k and x is not None]
        want = (sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert via_df[k] == float(want)


def test_numbers_are_seconds_on_the_wall_clock(spark):
    df = spark.createDataFrame([(1675245600, 1675245600.5), (None, float("nan"))], "a long, b double")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = df.select(*[to_wallclock(F.col(c), df.schema[c].dataType).alias(c) for c in df.columns]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(rows[0]) == (dt.datetime(2023, 2, 1, 10), dt.datetime(2023, 2, 1, 10, 0, 0, 500_000))
    assert tuple(rows[1]) == (None, None)
