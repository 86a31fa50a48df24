"""Round trips through real files: the partitioned table and drift-tolerant scans."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farebox.operators.conform import MissingColumnError, conform
from farebox.plans import answers
from farebox.plans.table_build import load_landing_zone
from farebox.plans.trips import clean_rows
from farebox.schema import CLEAN_COLUMNS, TABLE_SCHEMA, Period
from farebox.sources.lake import group_by_schema, read_table, scan_landed, write_partitions

from tests.conftest import assert_same_rows


def table_rows(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMA).select(*CLEAN_COLUMNS)


def trip(year, month, amount, vendor=1):
    pickup = dt.datetime(year, month, 3, 8)
    return (vendor, 1.0, amount, pickup, pickup + dt.timedelta(minutes=9), year, month, 8)


def test_dynamic_overwrite_replaces_only_receiving_partitions(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    old = [trip(2022, 1, 1.0), trip(2023, 1, 2.0), trip(2023, 5, 3.0), trip(2023, 5, 3.0)]
    assert write_partitions(table_rows(spark, old), path, mode="new") == 4
    new = [trip(2023, 5, 9.0), trip(2023, 2, 8.0)]
    assert write_partitions(table_rows(spark, new), path) == 2
    expected = [trip(2022, 1, 1.0), trip(2023, 1, 2.0), trip(2023, 5, 9.0), trip(2023, 2, 8.0)]
    assert_same_rows(read_table(spark, path).collect(), expected)
    write_partitions(table_rows(spark, new), path)
    assert_same_rows(read_table(spark, path).collect(), expected)
    assert {"trip_year=2022", "trip_year=2023"} <= set(os.listdir(path))
    assert {"trip_month=1", "trip_month=2", "trip_month=5"} == {
        d for d in os.listdir(f"{path}/trip_year=2023") if d.startswith("trip_month=")
    }


def test_new_folder_refuses_to_overwrite(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    write_partitions(table_rows(spark, [trip(2023, 1, 1.0)]), path, mode="new")
    with pytest.raises(Exception):
        write_partitions(table_rows(spark, [trip(2023, 1, 1.0)]), path, mode="new")


def test_few_files_per_partition(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    rows = [trip(2023, 1 + i % 5, float(i)) for i in range(2000)]
    write_partitions(table_rows(spark, rows).repartition(8), path, mode="new")
    for month in range(1, 6):
        files = [f for f in os.listdir(f"{path}/trip_year=2023/trip_month={month}") if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2


def test_empty_table_reads_with_schema(spark, tmp_dir):
    path = f"{tmp_dir}/empty"
    os.makedirs(path)
    df = read_table(spark, path)
    assert df.count() == 0 and df.columns == list(CLEAN_COLUMNS)


def test_month_slice_prunes_partitions(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    write_partitions(table_rows(spark, [trip(2023, m, 1.0) for m in range(1, 6)]), path, mode="new")
    sliced = answers.month_rows(read_table(spark, path), 2023, 5)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trip_year" in plan and "(trip_month#" in plan
    assert sliced.count() == 1


def _write(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def landing_zone(root, empty_march=False):
    """Landed files in drifting layouts; the rows are made up for the test."""
    base = pa.table(
        {
            "VendorID": pa.array([1, 2, None], pa.int64()),
            "tpep_pickup_datetime": pa.array([dt.datetime(2023, 1, 5, 8), dt.datetime(2023, 1, 6, 9), dt.datetime(2022, 12, 31, 23)], pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([dt.datetime(2023, 1, 5, 8, 30), dt.datetime(2023, 1, 6, 9, 5), dt.datetime(2023, 1, 1, 0, 5)], pa.timestamp("us")),
            "passenger_count": pa.array([1.0, 2.0, 1.0]),
            "total_amount": pa.array([10.0, 20.5, 7.0]),
            "airport_fee": pa.array([0.0, 1.25, 0.0]),
        }
    )
    drifted = pa.table(
        {
            "tpep_pickup_datetime": pa.array(["2023-02-01T10:00:00", " 2023-01-31 23:59:59 ", "N/A"]),
            "tpep_dropoff_datetime": pa.array(["2023-02-01 10:20:00.000000", "2023-02-01 00:10:00", "2023-02-01 00:10:00"]),
            "VendorID": pa.array([2, 1, 2], pa.int32()),
            "passenger_count": pa.array([3, 0, 1], pa.int64()),
            "total_amount": pa.array([15.0, 0.0, 3.0]),
            "Airport_fee": pa.array([0.0, 0.0, 0.0]),
            "cbd_congestion_fee": pa.array([0.75, 0.0, 0.0]),
        }
    )
    _write(f"{root}/year=2023/month=01/yellow_tripdata_2023-01.parquet", base)
    _write(f"{root}/year=2023/month=02/yellow_tripdata_2023-02.parquet", drifted)
    _write(f"{root}/year=2022/month=12/yellow_tripdata_2022-12.parquet", base)
    with open(f"{root}/year=2023/month=02/notes.txt", "w") as f:
        f.write("not a trip file")
    if empty_march:
        os.makedirs(f"{root}/year=2023/month=03", exist_ok=True)
        with open(f"{root}/year=2023/month=03/yellow_tripdata_2023-03.parquet", "wb"):
            pass
    return ["year=2023/month=01/yellow_tripdata_2023-01.parquet", "year=2023/month=02/yellow_tripdata_2023-02.parquet"]


def test_scan_groups_files_by_column_types(spark, tmp_dir):
    paths = landing_zone(tmp_dir)
    groups = group_by_schema(spark, [f"file://{tmp_dir}/{p}" for p in paths])
    assert len(groups) == 2
    rows = scan_landed(spark, tmp_dir, paths).collect()
    assert len(rows) == 6
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append(r)
    assert set(by_file) == set(paths)
    feb = {r.pickup_datetime: r for r in by_file[paths[1]]}
    assert set(feb) == {None, dt.datetime(2023, 2, 1, 10), dt.datetime(2023, 1, 31, 23, 59, 59)}
    assert feb[dt.datetime(2023, 1, 31, 23, 59, 59)].passenger_count == 0.0


def test_scan_does_not_depend_on_how_rows_are_split(spark, tmp_dir):
    paths = landing_zone(tmp_dir)
    whole = scan_landed(spark, tmp_dir, paths).drop("source_file").collect()
    split_root = f"{tmp_dir}/split"
    table = pq.read_table(f"{tmp_dir}/{paths[0]}")
    split_paths = []
    for i in range(3):
        rel = f"year=2023/month=01/part-{i}.parquet"
        _write(f"{split_root}/{rel}", table.slice(i, 1))
        split_paths.append(rel)
    drifted = pq.read_table(f"{tmp_dir}/{paths[1]}")
    _write(f"{split_root}/{paths[1]}", drifted)
    again = scan_landed(spark, split_root, list(reversed(split_paths)) + [paths[1]]).drop("source_file").collect()
    assert_same_rows(again, whole)


def test_missing_required_column_is_an_error(spark, tmp_dir):
    _write(f"{tmp_dir}/year=2023/month=03/x.parquet", pa.table({"VendorID": [1], "passenger_count": [1.0]}))
    with pytest.raises(MissingColumnError, match="total_amount"):
        scan_landed(spark, tmp_dir, ["year=2023/month=03/x.parquet"])


def test_load_landing_zone_places_rows_by_pickup(spark, tmp_dir):
    landing_zone(f"{tmp_dir}/landing")
    table = f"{tmp_dir}/table"
    write_partitions(table_rows(spark, [trip(2022, 6, 4.0), trip(2023, 1, 99.0), trip(2023, 3, 5.0)]), table, mode="new")
    result = load_landing_zone(spark, f"{tmp_dir}/landing", table, Period.months(2023, 1, 5))
    assert result.rows_written == 4
    first = result.table.collect()
    got = {(r.trip_year, r.trip_month, r.total_amount) for r in first}
    # January is replaced (including the stray from the February file); March and 2022 stay.
    assert got == {(2022, 6, 4.0), (2023, 1, 10.0), (2023, 1, 20.5), (2023, 1, 0.0), (2023, 2, 15.0), (2023, 3, 5.0)}
    again = load_landing_zone(spark, f"{tmp_dir}/landing", table, Period.months(2023, 1, 5))
    assert_same_rows(again.table.collect(), first)


def test_reload_of_one_month_keeps_the_others(spark, tmp_dir):
    landing_zone(f"{tmp_dir}/landing")
    table = f"{tmp_dir}/table"
    write_partitions(table_rows(spark, [trip(2023, 1, 99.0), trip(2023, 2, 98.0)]), table, mode="new")
    result = load_landing_zone(spark, f"{tmp_dir}/landing", table, Period.month(2023, 2))
    got = sorted((r.trip_month, r.total_amount) for r in result.table.collect())
    assert got == [(1, 99.0), (2, 15.0)]


def test_no_landed_file_is_an_error(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/landing/year=2023/month=01")
    with pytest.raises(FileNotFoundError, match="year=2023"):
        load_landing_zone(spark, f"{tmp_dir}/landing", f"{tmp_dir}/table", Period.months(2023, 1, 5))


def test_conform_then_clean_matches_scan(spark, tmp_dir):
    paths = landing_zone(tmp_dir)
    scanned = clean_rows(scan_landed(spark, tmp_dir, paths)).collect()
    frames = [conform(spark.read.parquet(f"{tmp_dir}/{p}")) for p in paths]
    direct = clean_rows(frames[0].unionByName(frames[1])).collect()
    assert_same_rows(scanned, direct)


def test_strict_load_of_landed_files_writes_nothing(spark, tmp_dir):
    from farebox.plans.trips import UnreadableDateTimeError

    landing_zone(f"{tmp_dir}/landing")
    table = f"{tmp_dir}/table"
    write_partitions(table_rows(spark, [trip(2023, 1, 99.0)]), table, mode="new")
    with pytest.raises(UnreadableDateTimeError, match="tpep_pickup_datetime.*N/A"):
        load_landing_zone(spark, f"{tmp_dir}/landing", table, Period.months(2023, 1, 5), strict=True)
    assert [r.total_amount for r in read_table(spark, table).collect()] == [99.0]


def test_month_end_refresh_over_real_files(spark, tmp_dir):
    from farebox.plans.answers import dashboard_figures
    from farebox.plans.table_build import refresh_landing_zone

    landing_zone(f"{tmp_dir}/site-files")
    site = f"{tmp_dir}/site"
    os.makedirs(site)
    # The download site serves the February file under its public name.
    with open(f"{tmp_dir}/site-files/year=2023/month=02/yellow_tripdata_2023-02.parquet", "rb") as src:
        with open(f"{site}/yellow_tripdata_2023-02.parquet", "wb") as dst:
            dst.write(src.read())
    root = f"{tmp_dir}/landing"
    os.makedirs(f"{root}/year=2023/month=01")
    with open(f"{tmp_dir}/site-files/year=2023/month=01/yellow_tripdata_2023-01.parquet", "rb") as src:
        with open(f"{root}/year=2023/month=01/yellow_tripdata_2023-01.parquet", "wb") as dst:
            dst.write(src.read())
    table = f"{tmp_dir}/table"
    write_partitions(table_rows(spark, [trip(2022, 6, 4.0)]), table, mode="new")

    figures = refresh_landing_zone(spark, root, table, ["01", "02"], Period.months(2023, 1, 5), "file://" + site)
    got = {(r.report, r.bucket): r.value for r in figures.collect()}
    assert os.path.exists(f"{root}/year=2023/month=02/yellow_tripdata_2023-02.parquet")
    assert got == {(r.report, r.bucket): r.value for r in dashboard_figures(read_table(spark, table)).collect()}
    assert got[("total_records", None)] == 5.0


def test_an_empty_landed_file_stops_the_load_before_it_writes(spark, tmp_dir):
    landing_zone(f"{tmp_dir}/landing", empty_march=True)
    table = f"{tmp_dir}/table"
    write_partitions(table_rows(spark, [trip(2023, 3, 5.0)]), table, mode="new")
    with pytest.raises(ValueError, match="yellow_tripdata_2023-03.parquet is empty"):
        load_landing_zone(spark, f"{tmp_dir}/landing", table, Period.months(2023, 1, 5))
    assert [r.total_amount for r in read_table(spark, table).collect()] == [5.0]


def test_a_part_of_a_month_cannot_be_loaded(spark, tmp_dir):
    landing_zone(f"{tmp_dir}/landing")
    with pytest.raises(ValueError, match="whole months"):
        load_landing_zone(spark, f"{tmp_dir}/landing", f"{tmp_dir}/table", Period(dt.date(2023, 1, 10), dt.date(2023, 1, 12)))


def test_commands_land_build_and_report(spark, tmp_dir, capsys):
    from farebox.__main__ import main

    for month, path in enumerate(landing_zone(f"{tmp_dir}/files"), start=1):
        os.makedirs(f"{tmp_dir}/site", exist_ok=True)
        os.rename(f"{tmp_dir}/files/{path}", f"{tmp_dir}/site/yellow_tripdata_2023-0{month}.parquet")
    months = ["--months", "2023-01", "2023-02"]
    for action in ("landed", "skipped"):
        main(["land", f"{tmp_dir}/landing", *months, "--source", f"file://{tmp_dir}/site"])
        assert capsys.readouterr().out.count(action) == 2
    main(["build", f"{tmp_dir}/landing", "--table", f"{tmp_dir}/table", *months])
    assert read_table(spark, f"{tmp_dir}/table").count() == 4
    main(["refresh", f"{tmp_dir}/landing", "--table", f"{tmp_dir}/table", *months, "--source", f"file://{tmp_dir}/site"])
    assert "total_records" in capsys.readouterr().out


def test_listing_and_footers_also_run_as_spark_jobs(spark, tmp_dir):
    paths = landing_zone(tmp_dir, empty_march=True)
    from farebox.sources import landing

    small = sorted(tuple(r)[:2] for r in landing.list_landing(spark, tmp_dir).collect())
    groups_small = group_by_schema(spark, [f"file://{tmp_dir}/{p}" for p in paths])
    old = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1")
    try:
        large = sorted(tuple(r)[:2] for r in landing.list_landing(spark, tmp_dir).collect())
        groups_large = group_by_schema(spark, [f"file://{tmp_dir}/{p}" for p in paths])
    finally:
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", old)
    assert small == large and len(small) == 5
    assert groups_small == groups_large and len(groups_small) == 2


@pytest.mark.parametrize(
    "uri, root, expected",
    [
        ("file:/tmp/x/landing/year=2023/month=01/a.parquet", "/tmp/x/landing", "year=2023/month=01/a.parquet"),
        ("file:///tmp/x/landing/year=2023/month=01/a.parquet", "/tmp/x/landing", "year=2023/month=01/a.parquet"),
        ("s3a://bucket/landing/year=2023/month=02/b.parquet", "/landing", "year=2023/month=02/b.parquet"),
        ("hdfs://nn:8020/data/land+ing/year=2023/month=03/c.parquet", "/data/land+ing", "year=2023/month=03/c.parquet"),
    ],
)
def test_relative_landing_paths(spark, uri, root, expected):
    from pyspark.sql import functions as F

    from farebox.sources.lake import relative_path_pattern

    df = spark.createDataFrame([(uri,)], "p string")
    assert df.select(F.regexp_extract("p", relative_path_pattern(root), 1)).first()[0] == expected
