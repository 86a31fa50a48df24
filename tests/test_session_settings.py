"""Results must not depend on session settings: time zone and ANSI mode."""

import contextlib

import pytest
from pyspark.sql import functions as F

from farebox.plans import answers, trips
from farebox.streaming.trips import event_time

from tests.conftest import assert_same_rows


@contextlib.contextmanager
def session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_jobs_agree_across_session_zones(spark, lake_dir, zone):
    jobs = [trips.clean_trips, trips.quality_report, answers.dashboard_summary, trips.cross_month_trips]
    utc = [job(spark, lake_dir).collect() for job in jobs]
    with session_zone(spark, zone):
        other = [job(spark, lake_dir).collect() for job in jobs]
    for a, b in zip(utc, other):
        assert_same_rows(b, a)


def test_event_time_reads_wall_clock_as_utc(spark):
    df = spark.createDataFrame([("2023-03-12 02:30:00",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    with session_zone(spark, "America/New_York"):
        ny = df.select(F.unix_timestamp(event_time("t"))).first()[0]
    assert ny == 1678588200


def test_jobs_agree_with_ansi_mode_off(spark, lake_dir):
    jobs = [trips.clean_trips, trips.quality_report, answers.dashboard_summary, answers.monthly_avg_amount_sql]
    default = [job(spark, lake_dir).collect() for job in jobs]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = [job(spark, lake_dir).collect() for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    for a, b in zip(default, lenient):
        assert_same_rows(b, a)
