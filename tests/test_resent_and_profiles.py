"""Files sent again, refunds, raw-file profiles and reports by zone, on small made-up tables."""

import math

from farebox.plans import inspection, resent
from farebox.plans.lake import LakeFolder
from farebox.sources.lake import read_table, replace_partitions, write_partitions

from tests.conftest import assert_same_rows, duck_rows, ts

TRIP = (
    "VendorID long, passenger_count double, total_amount double, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, source_file string"
)


def trip(amount, day="2023-03-05", vendor=1, file="year=2023/month=03/a.parquet"):
    return vendor, 1.0, amount, ts(f"{day} 10:00:00"), ts(f"{day} 10:20:00"), 7, 8, file


def test_profile_of_odd_values(spark):
    rows = [("f", 0.0, "a"), ("f", -0.0, "A"), ("f", math.nan, None), ("f", None, "a"), ("g", None, None)]
    raw = spark.createDataFrame(rows, "source_file string, Fee double, Flag string")
    got = {(r.source_file, r.column_name): tuple(r)[2:] for r in inspection.column_profile(raw).collect()}
    low, high = got[("f", "fee")][-2:]
    assert got[("f", "fee")][:4] == ("double", 4, 1, 2) and low == 0 and math.isnan(high)
    assert got[("f", "flag")] == ("string", 4, 1, 2, None, None)
    assert got[("g", "fee")] == ("double", 1, 1, 0, None, None)


def test_profile_tells_close_values_apart(spark):
    rows = [("f", 2**53, 0.5, ts("2023-03-12 02:30:00")), ("f", 2**53 + 1, 0.5, ts("2023-03-12 03:30:00"))]
    raw = spark.createDataFrame(rows, "source_file string, Id long, Fee float, At timestamp_ntz")
    got = {r.column_name: (r.data_type, r.null_count, r.distinct_count, r.min_value) for r in inspection.column_profile(raw).collect()}
    assert got == {"id": ("bigint", 0, 2, 2.0**53), "fee": ("float", 0, 1, 0.5), "at": ("timestamp_ntz", 0, 2, None)}


def test_profile_counts_match_the_tables(spark, lake_dir):
    got = inspection.profile_raw_files(spark, lake_dir).where("column_name = 'total_amount'")
    expected = " UNION ALL ".join(
        f"SELECT '{name}', source_file, 'total_amount', 'double', count(*), count(*) - count(total_amount), count(DISTINCT total_amount), "
        f"min(total_amount), max(total_amount) FROM {name} GROUP BY source_file"
        for name in ("trip_records", "trip_records_drifted", "trip_records_resent")
    )
    assert_same_rows(got.collect(), duck_rows(lake_dir, expected))


def test_each_refund_cancels_one_trip(spark):
    rows = [trip(10.0), trip(10.0), trip(10.0), trip(-10.0), trip(-10.0), trip(40.0), trip(-40.0, vendor=2), trip(5.0, vendor=None), trip(-5.0, vendor=None)]
    rows += [trip(8.0, "2023-04-01"), trip(-8.0, "2023-04-01"), trip(-8.0, "2023-04-01")]
    got = resent.amounts_net_of_refunds([spark.createDataFrame(rows, TRIP)]).collect()
    assert sorted(map(tuple, got)) == [(2023, 3, 5, 3, 15.0, 25.0), (2023, 4, 1, 1, 8.0, None)]


def test_reload_empties_a_month_whose_trips_moved(spark, tmp_dir):
    table, file = f"{tmp_dir}/trips", "year=2023/month=03/a.parquet"
    earlier = [spark.createDataFrame([trip(1.0, "2023-02-28"), trip(2.0), trip(3.0, "2023-05-01", file="year=2023/month=05/b.parquet")], TRIP)]
    write_partitions(resent.clean_batches(earlier), table, mode="new")
    new = spark.createDataFrame([trip(4.0, file=file), trip(4.0, file=file)], TRIP)
    for _ in range(2):
        stored = resent.reload_files(spark, earlier, new, table).table
        assert sorted((r.trip_month, r.total_amount) for r in stored.collect()) == [(3, 4.0), (5, 3.0)]
    assert replace_partitions(stored, table, []) == 0 and read_table(spark, table).count() == 2


def test_reloading_the_lake_twice_changes_nothing(spark, lake_dir, tmp_dir):
    lake, table = LakeFolder(lake_dir), f"{tmp_dir}/trips"
    write_partitions(lake.trips(spark), table, mode="new")
    for _ in range(2):
        stored = resent.reload_files(spark, lake.raw_batches(spark), lake.resent(spark), table).table
        assert_same_rows(stored.collect(), duck_rows(lake_dir, resent.RELOADED_TABLE_CHECK_SQL))
