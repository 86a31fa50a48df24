import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.operators.conform import MissingColumnError, conform
from farebox.plans.trips import UnreadableDateTimeError, clean_batches, rejected_rows

from tests.conftest import ts

RAW_SCHEMA = (
    "VendorID bigint, passenger_count double, total_amount double, "
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, source_file string"
)
BASE = dict(
    VendorID=1,
    passenger_count=1.0,
    total_amount=10.0,
    tpep_pickup_datetime=ts("2023-05-10 08:00:00"),
    tpep_dropoff_datetime=ts("2023-05-10 08:20:00"),
    source_file="year=2023/month=05/yellow_tripdata_2023-05.parquet",
)
COLS = list(BASE)


def raw(spark, *changes):
    rows = [tuple({**BASE, **c}[k] for k in COLS) for c in changes]
    return spark.createDataFrame(rows, RAW_SCHEMA)


EDGE_CASES = [
    ({}, True),
    ({"tpep_pickup_datetime": None}, False),
    ({"tpep_dropoff_datetime": None}, False),
    ({"passenger_count": None}, False),
    ({"total_amount": None}, False),
    ({"VendorID": None}, True),
    ({"passenger_count": -1.0}, False),
    ({"total_amount": -0.01}, False),
    ({"passenger_count": 0.0}, True),
    ({"total_amount": 0.0}, True),
    ({"total_amount": float("nan")}, True),
    ({"total_amount": float("inf")}, True),
    ({"tpep_pickup_datetime": ts("2023-01-01 00:00:00")}, True),
    ({"tpep_pickup_datetime": ts("2023-05-31 23:59:59.999999")}, True),
    ({"tpep_pickup_datetime": ts("2022-12-31 23:59:59")}, False),
    ({"tpep_pickup_datetime": ts("2023-06-01 00:00:00")}, False),
    ({"tpep_pickup_datetime": ts("2022-05-10 08:00:00")}, False),
    ({"tpep_dropoff_datetime": ts("2023-05-10 07:00:00")}, True),
    ({"tpep_dropoff_datetime": ts("2023-06-02 07:00:00")}, True),
]


@pytest.mark.parametrize("change, kept", EDGE_CASES)
def test_edge_rows(spark, change, kept):
    out = clean_batches([raw(spark, change)]).collect()
    assert len(out) == (1 if kept else 0)
    if kept and not change:
        r = out[0]
        assert (r.trip_year, r.trip_month, r.pickup_hour, r.vendor_id) == (2023, 5, 8, 1)


def test_repeated_rows_are_kept(spark):
    assert clean_batches([raw(spark, {}, {})]).count() == 2


def test_each_row_rejected_or_kept_once(spark):
    changes = [c for c, _ in EDGE_CASES]
    df = conform(raw(spark, *changes), keep=["source_file"])
    clean = clean_batches([raw(spark, *changes)]).count()
    rejected = rejected_rows(df).count()
    assert clean + rejected == len(changes)


def test_null_fails_only_its_own_rule(spark):
    df = conform(raw(spark, {"passenger_count": None, "tpep_pickup_datetime": None}), keep=["source_file"])
    assert rejected_rows(df).first().failed_rules == ["passenger_count_not_null", "pickup_not_null"]


def test_quality_report_counts_every_rule(spark):
    df = conform(
        raw(spark, {"passenger_count": -1.0, "total_amount": -5.0}, {"total_amount": None}, {}, {"tpep_pickup_datetime": ts("2024-01-01 00:00:00")})
    )
    report = dict(quality.quality_report(df, quality.trip_rules()).collect())
    assert report == {
        "pickup_not_null": 0,
        "dropoff_not_null": 0,
        "passenger_count_not_null": 0,
        "total_amount_not_null": 1,
        "passenger_count_non_negative": 1,
        "total_amount_non_negative": 1,
        "pickup_in_period": 1,
    }


def test_drifted_text_and_types(spark):
    drifted = spark.createDataFrame(
        [
            (" 2023-05-10T08:00:00 ", "2023-05-10 08:20:00.000000", 2, 3, 12.5, "x", 1.0),
            ("junk", "2023-05-10 08:20:00", 2, 3, 12.5, "x", 1.0),
            ("2023-05-10 08:00:00", None, 2, 3, 12.5, "x", 1.0),
        ],
        "tpep_pickup_datetime string, tpep_dropoff_datetime string, vendorid int, passenger_count bigint, "
        "total_amount double, source_file string, extra double",
    )
    out = conform(drifted)
    assert out.schema.simpleString() == (
        "struct<vendor_id:int,passenger_count:double,total_amount:double,"
        "pickup_datetime:timestamp_ntz,dropoff_datetime:timestamp_ntz>"
    )
    rows = out.collect()
    assert rows[0].pickup_datetime == dt.datetime(2023, 5, 10, 8) and rows[0].passenger_count == 3.0
    assert rows[1].pickup_datetime is None and rows[2].dropoff_datetime is None
    assert clean_batches([drifted]).count() == 1


def test_missing_column_is_an_error(spark):
    df = raw(spark, {}).drop("total_amount")
    with pytest.raises(MissingColumnError):
        conform(df)


def test_strict_load_fails_on_unreadable_text(spark):
    bad = spark.createDataFrame(
        [("2023-05-10 08:00:00", "2023-05-10 08:20:00", 1, 1, 10.0), ("junk", "2023-05-10 08:20:00", 1, 1, 10.0)],
        "tpep_pickup_datetime string, tpep_dropoff_datetime string, VendorID int, passenger_count bigint, total_amount double",
    )
    with pytest.raises(UnreadableDateTimeError, match="tpep_pickup_datetime.*junk"):
        clean_batches([bad], strict=True)
    good = bad.where(F.col("tpep_pickup_datetime") != "junk")
    assert clean_batches([good], strict=True).count() == 1
    nulls = spark.createDataFrame(
        [(None, "2023-05-10 08:20:00", 1, 1, 10.0)],
        "tpep_pickup_datetime string, tpep_dropoff_datetime string, VendorID int, passenger_count bigint, total_amount double",
    )
    assert clean_batches([nulls], strict=True).count() == 0


def test_anomaly_report(spark):
    clean = clean_batches(
        [raw(spark, {"VendorID": None}, {"tpep_dropoff_datetime": ts("2023-05-10 07:00:00")}, {"passenger_count": 0.0, "total_amount": 0.0}, {})]
    )
    assert dict(quality.anomaly_report(clean).collect()) == {
        "null_vendor": 1,
        "dropoff_before_pickup": 1,
        "zero_passengers": 1,
        "zero_amount": 1,
    }
