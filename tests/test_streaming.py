"""Streams over landed files: exactly-once results across stops and restarts."""

import datetime as dt
import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq

from farebox.operators import quality
from farebox.operators.conform import conform
from farebox.plans.trips import clean_batches, rejected_rows
from farebox.sources.lake import read_table
from farebox.streaming import trips as st

from tests.conftest import assert_same_rows, ts

BASE_SCHEMA = pa.schema(
    [
        ("VendorID", pa.int64()),
        ("tpep_pickup_datetime", pa.timestamp("us")),
        ("tpep_dropoff_datetime", pa.timestamp("us")),
        ("passenger_count", pa.float64()),
        ("total_amount", pa.float64()),
        ("source_file", pa.string()),
    ]
)


def base_file(folder, name, month, n, start=0):
    """Made-up raw trips: some repeated, some breaking rules, some outside the period."""
    rows = []
    for i in range(start, start + n):
        pickup = dt.datetime(2023, month, 1 + i % 27, i % 24, i % 60)
        amount = None if i % 17 == 0 else (-1.0 if i % 19 == 0 else float(i % 50) + 0.25)
        rows.append((1 + i % 2, pickup, pickup + dt.timedelta(minutes=12), float(i % 5), amount, f"year=2023/month={month:02d}/{name}"))
    rows.append(rows[0])
    rows.append((2, dt.datetime(2022, 12, 31, 22, 0), dt.datetime(2022, 12, 31, 22, 5), 1.0, 5.0, f"year=2023/month={month:02d}/{name}"))
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(c, f.type) for f, c in zip(BASE_SCHEMA, cols)}, schema=BASE_SCHEMA)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}")


def drifted_file(folder, name):
    table = pa.table(
        {
            "tpep_pickup_datetime": ["2023-02-01T10:00:00", "junk", " 2023-02-03 11:00:00 "],
            "tpep_dropoff_datetime": ["2023-02-01 10:20:00", "2023-02-02 10:20:00", "2023-02-03 11:30:00.000000"],
            "VendorID": pa.array([2, 1, None], pa.int32()),
            "passenger_count": pa.array([3, 1, 0], pa.int64()),
            "total_amount": [15.5, 3.0, 0.0],
            "source_file": ["year=2023/month=02/" + name] * 3,
        }
    )
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}")


def sources(spark, base_dir, drift_dir):
    base_schema = spark.read.parquet(base_dir).schema
    drift_schema = spark.read.parquet(drift_dir).schema
    return [st.FileSource(base_dir, "*.parquet", base_schema), st.FileSource(drift_dir, "*.parquet", drift_schema)]


def batch_inputs(spark, base_dir, drift_dir):
    return [spark.read.parquet(base_dir), spark.read.parquet(drift_dir)]


def stop_after_first_batch(query):
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None):
        time.sleep(0.2)
    query.stop()


def test_clean_stream_survives_stop_and_restart(spark, tmp_dir):
    base, drift, out, ckpt = (f"{tmp_dir}/{n}" for n in ("base", "drift", "out", "ckpt"))
    for m in (1, 3, 4):
        base_file(base, f"yellow_tripdata_2023-{m:02d}.parquet", m, 60)
    drifted_file(drift, "yellow_tripdata_2023-02.parquet")
    srcs = sources(spark, base, drift)

    first = st.start_clean_trips(st.conformed_stream(spark, srcs, max_files_per_trigger=1), out, ckpt, available_now=False)
    stop_after_first_batch(first)
    base_file(base, "yellow_tripdata_2023-05.parquet", 5, 40)
    st.start_clean_trips(st.conformed_stream(spark, srcs, max_files_per_trigger=1), out, ckpt).awaitTermination()
    st.start_clean_trips(st.conformed_stream(spark, srcs), out, ckpt).awaitTermination()

    expected = clean_batches(batch_inputs(spark, base, drift)).collect()
    assert_same_rows(read_table(spark, out).collect(), expected)
    assert {d for d in os.listdir(out) if d.startswith("trip_year=")} == {"trip_year=2023"}


def test_rejected_stream_writes_each_row_once(spark, tmp_dir):
    base, drift, out, ckpt = (f"{tmp_dir}/{n}" for n in ("base", "drift", "out", "ckpt"))
    base_file(base, "a.parquet", 1, 80)
    drifted_file(drift, "b.parquet")
    srcs = sources(spark, base, drift)
    st.start_rejected_trips(st.conformed_stream(spark, srcs), out, ckpt).awaitTermination()
    base_file(base, "c.parquet", 3, 50)
    st.start_rejected_trips(st.conformed_stream(spark, srcs), out, ckpt).awaitTermination()
    conformed = [conform(b, keep=["source_file"]) for b in batch_inputs(spark, base, drift)]
    expected = rejected_rows(conformed[0].unionByName(conformed[1])).collect()
    assert_same_rows(spark.read.parquet(out).select(*st.REJECTED_COLUMNS).collect(), expected)


def test_running_aggregates_survive_restarts(spark, tmp_dir):
    base, drift = f"{tmp_dir}/base", f"{tmp_dir}/drift"
    base_file(base, "a.parquet", 1, 70)
    drifted_file(drift, "b.parquet")
    srcs = sources(spark, base, drift)
    keys = ["trip_year", "trip_month", "pickup_hour"]

    def run_all():
        stream = st.conformed_stream(spark, srcs, max_files_per_trigger=1)
        st.start_running_aggregate(st.running_counts(stream), f"{tmp_dir}/counts", f"{tmp_dir}/c1").awaitTermination()
        stream = st.conformed_stream(spark, srcs, max_files_per_trigger=1)
        means = st.running_means(stream, keys, "passenger_count", "avg_passenger_count")
        st.start_running_aggregate(means, f"{tmp_dir}/means", f"{tmp_dir}/c2").awaitTermination()
        stream = st.conformed_stream(spark, srcs)
        st.start_running_aggregate(
            st.running_rule_failures(stream), f"{tmp_dir}/rules", f"{tmp_dir}/c3", finish=st.rule_failures_as_rows
        ).awaitTermination()

    run_all()
    base_file(base, "c.parquet", 4, 30)
    run_all()

    clean = clean_batches(batch_inputs(spark, base, drift))
    counts = clean.groupBy("trip_year", "trip_month").count().collect()
    assert_same_rows(st.latest_result(spark, f"{tmp_dir}/counts").select("trip_year", "trip_month", "trip_count").collect(), counts)
    from farebox.operators.reports import mean_by

    means = mean_by(clean, keys, "passenger_count", "avg_passenger_count", count_alias="trip_count").collect()
    assert_same_rows(st.latest_result(spark, f"{tmp_dir}/means").select(*keys, "trip_count", "avg_passenger_count").collect(), means)
    conformed = [conform(b) for b in batch_inputs(spark, base, drift)]
    rules = quality.quality_report(conformed[0].unionByName(conformed[1]), quality.trip_rules()).collect()
    assert_same_rows(st.latest_result(spark, f"{tmp_dir}/rules").collect(), rules)

    # A result that is still being written is not read.
    os.makedirs(f"{tmp_dir}/rules/batch=999/_temporary")
    assert_same_rows(st.latest_result(spark, f"{tmp_dir}/rules").collect(), rules)


def test_windowed_counts_drop_rows_behind_the_watermark(spark, tmp_dir):
    folder, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    os.makedirs(folder)

    def write(name, pickups):
        table = pa.table(
            {
                "VendorID": pa.array([1] * len(pickups), pa.int64()),
                "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
                "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=5) for p in pickups], pa.timestamp("us")),
                "passenger_count": [1.0] * len(pickups),
                "total_amount": [9.0] * len(pickups),
                "source_file": ["x"] * len(pickups),
            }
        )
        pq.write_table(table, f"{folder}/{name}")
        stamp = 1_700_000_000 + int(name.split(".")[0]) * 60
        os.utime(f"{folder}/{name}", (stamp, stamp))

    def h(hour, minute=0):
        return dt.datetime(2023, 3, 1, hour, minute)

    write("1.parquet", [h(8, 5), h(8, 50), h(9, 10)])
    write("2.parquet", [h(14, 0)])
    write("3.parquet", [h(14, 30)])
    write("4.parquet", [h(8, 30)])  # arrives long after 14:00 was seen: behind a 2-hour watermark
    write("5.parquet", [h(20, 0)])
    src = [st.FileSource(folder, "*.parquet", spark.read.parquet(folder).schema)]
    st.start_windowed_counts(st.conformed_stream(spark, src, max_files_per_trigger=1), out, ckpt, "2 hours").awaitTermination()
    got = {(r.window_start, r.trip_count) for r in spark.read.parquet(out).collect()}
    assert (h(8), 2) in got and (h(9), 1) in got and (h(14), 2) in got
    assert all(start != h(20) for start, _ in got)


def test_landing_inventory_stream_records_each_file_once(spark, tmp_dir):
    root, out, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    for rel in ("year=2023/month=01/a.parquet", "year=2023/month=01/a.parquet.part", "year=2022/month=12/b.parquet"):
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "wb") as f:
            f.write(b"x" * 10)

    def run():
        query = (
            st.landed_parquet_stream(st.landing_file_stream(spark, root))
            .writeStream.format("parquet")
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start(out)
        )
        query.awaitTermination()

    run()
    os.makedirs(f"{root}/year=2023/month=02")
    with open(f"{root}/year=2023/month=02/c.parquet", "wb") as f:
        f.write(b"yy")
    run()
    run()
    got = sorted((r.path, r.size_bytes, r.year, r.month) for r in spark.read.parquet(out).collect())
    assert got == [
        ("year=2022/month=12/b.parquet", 10, 2022, 12),
        ("year=2023/month=01/a.parquet", 10, 2023, 1),
        ("year=2023/month=02/c.parquet", 2, 2023, 2),
    ]


def test_landing_zone_stream_keeps_the_table_current(spark, tmp_dir):
    from farebox.plans.table_build import load_landing_zone
    from farebox.schema import Period
    from farebox.sources.lake import write_partitions
    from tests.test_lake_io import landing_zone, table_rows, trip

    root = f"{tmp_dir}/landing"
    streamed, batch = f"{tmp_dir}/streamed", f"{tmp_dir}/batch"
    for table in (streamed, batch):
        write_partitions(table_rows(spark, [trip(2023, 1, 99.0), trip(2023, 7, 7.0)]), table, mode="new")

    os.makedirs(f"{root}/year=2023/month=01")
    first = landing_zone(f"{tmp_dir}/all")
    shutil.copyfile(f"{tmp_dir}/all/{first[0]}", f"{root}/{first[0]}")

    def period(year):
        return Period.months(year, 1, 5) if year == 2023 else None

    st.start_landing_zone_loads(spark, root, streamed, f"{tmp_dir}/ckpt", period).awaitTermination()
    os.makedirs(f"{root}/year=2023/month=02")
    shutil.copyfile(f"{tmp_dir}/all/{first[1]}", f"{root}/{first[1]}")
    st.start_landing_zone_loads(spark, root, streamed, f"{tmp_dir}/ckpt", period).awaitTermination()
    st.start_landing_zone_loads(spark, root, streamed, f"{tmp_dir}/ckpt", period).awaitTermination()

    expected = load_landing_zone(spark, root, batch, Period.months(2023, 1, 5)).table.collect()
    assert_same_rows(read_table(spark, streamed).collect(), expected)
    assert (2023, 7) in {(r.trip_year, r.trip_month) for r in expected}


def test_lake_tables_stored_as_folders_stream_too(spark, lake_dir, tmp_dir):
    from farebox.plans.lake import RAW_TABLES
    from farebox.plans.trips import clean_trips
    from farebox.streaming import jobs

    lake = f"{tmp_dir}/lake"
    for name in RAW_TABLES:
        spark.read.parquet(f"{lake_dir}/{name}.parquet").repartition(3).write.parquet(f"{lake}/{name}.parquet")
    assert_same_rows(jobs.stream_clean_trips(spark, lake).collect(), clean_trips(spark, lake_dir).collect())


def test_an_early_stray_does_not_replace_a_stored_month(spark, tmp_dir):
    from farebox.schema import Period
    from farebox.sources.lake import write_partitions
    from tests.test_lake_io import landing_zone, table_rows, trip

    root, table = f"{tmp_dir}/landing", f"{tmp_dir}/table"
    paths = landing_zone(f"{tmp_dir}/all")
    write_partitions(table_rows(spark, [trip(2023, 1, 99.0), trip(2023, 2, 98.0)]), table, mode="new")
    # The February file also holds a trip of January, whose own file has not landed.
    os.makedirs(f"{root}/year=2023/month=02")
    shutil.copyfile(f"{tmp_dir}/all/{paths[1]}", f"{root}/{paths[1]}")
    st.start_landing_zone_loads(spark, root, table, f"{tmp_dir}/ckpt", lambda y: Period.months(y, 1, 5)).awaitTermination()
    got = {(r.trip_month, r.total_amount) for r in read_table(spark, table).collect()}
    assert got == {(1, 99.0), (2, 15.0)}


def test_streaming_jobs_resume_and_do_not_depend_on_the_number_of_files(spark, lake_dir, tmp_dir):
    from farebox.plans.lake import RAW_TABLES
    from farebox.streaming import jobs

    lake = f"{tmp_dir}/lake"
    for name in RAW_TABLES:
        spark.read.parquet(f"{lake_dir}/{name}.parquet").repartition(16).write.parquet(f"{lake}/{name}.parquet")
    one, many = (jobs.stream_windowed_trip_counts(spark, x) for x in (lake_dir, lake))
    assert_same_rows(many.collect(), one.collect())

    folder = f"{tmp_dir}/progress"
    before = jobs.stream_clean_trips(spark, lake, folder).count()
    assert jobs.stream_clean_trips(spark, lake, folder).count() == before
    more = spark.read.parquet(f"{lake}/{RAW_TABLES[0]}.parquet").coalesce(1)
    more.write.mode("append").parquet(f"{lake}/{RAW_TABLES[0]}.parquet")
    assert jobs.stream_clean_trips(spark, lake, folder).count() > before


def test_corrections_pair_up_whenever_they_arrive_and_keep_no_rows_in_memory(spark, tmp_dir):
    columns = (
        "source_file string, vendor_id int, passenger_count double, total_amount double, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long"
    )

    def arrived(side, *trips):
        rows = [("a.parquet", *trip, ts("2023-02-01 10:00:00"), ts("2023-02-01 10:20:00"), 7, 8) for trip in trips]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/{side}")

    def pairs():
        sides = [spark.readStream.schema(columns).parquet(f"{tmp_dir}/{side}") for side in ("earlier", "resent")]
        query = st.start_corrected_trips(*sides, f"{tmp_dir}/out", f"{tmp_dir}/progress")
        query.awaitTermination()
        assert all(x["stateOperators"] == [] for x in query.recentProgress)
        found = spark.read.parquet(f"{tmp_dir}/out").select("vendor_id", "old_passenger_count", "new_passenger_count", "old_total_amount", "new_total_amount")
        return sorted(map(tuple, found.collect()), key=str)

    arrived("resent", (None, 1.0, 12.0), (1, 1.0, 5.0))
    arrived("earlier", (1, None, 5.0))
    first = (1, None, 1.0, 5.0, 5.0)
    assert pairs() == [first]
    arrived("earlier", (None, 1.0, 10.0), (None, 1.0, 10.0), (1, None, 5.0), (None, 1.0, -3.0))
    assert pairs() == [first, (None, 1.0, 1.0, 10.0, 12.0)]
    arrived("resent", (None, 1.0, 10.0), (None, 1.0, 11.0), (None, 1.0, 12.0))
    assert pairs() == pairs() == [first, (None, 1.0, 1.0, 10.0, 11.0), (None, 1.0, 1.0, 10.0, 12.0)]
