"""Table loads on the lake folders' tables, checked against DuckDB statements."""

import pytest

from farebox.plans import publishing, table_build
from farebox.plans.lake import LakeFolder
from farebox.plans.trips import clean_batches
from farebox.schema import DEFAULT_PERIOD, Period
from farebox.sources.lake import read_table, write_partitions

from tests.conftest import assert_same_rows, duck_rows


@pytest.fixture(params=["sf0.01", "odd"])
def lake(request, data_root):
    folder = data_root / request.param
    if not folder.is_dir():
        pytest.skip(f"no {request.param} tables")
    return str(folder)


def stored_copy(spark, lake, tmp_dir):
    path = f"{tmp_dir}/trip_table"
    write_partitions(LakeFolder(lake).trips(spark), path, mode="new")
    return path


def test_build(spark, lake, tmp_dir):
    folder = LakeFolder(lake)
    table = stored_copy(spark, lake, tmp_dir)
    result = table_build.load_landed_batches(spark, folder.raw_batches(spark), folder.listing(spark), table, DEFAULT_PERIOD)
    rows = result.table.collect()
    assert_same_rows(rows, duck_rows(lake, table_build.BUILD_TRIP_TABLE_CHECK_SQL))
    again = table_build.load_landed_batches(spark, folder.raw_batches(spark), folder.listing(spark), table, DEFAULT_PERIOD)
    assert again.rows_written == result.rows_written
    assert_same_rows(again.table.collect(), rows)


def test_rebuild_one_month(spark, lake, tmp_dir):
    folder = LakeFolder(lake)
    table = stored_copy(spark, lake, tmp_dir)
    result = table_build.load_landed_batches(
        spark, folder.raw_batches(spark), folder.listing(spark), table, Period.month(2023, 5)
    )
    assert_same_rows(result.table.collect(), duck_rows(lake, table_build.REBUILD_TRIP_MONTHS_CHECK_SQL))


def test_merge(spark, lake, tmp_dir):
    table = stored_copy(spark, lake, tmp_dir)
    table_build.merge_into_table(clean_batches(LakeFolder(lake).raw_batches(spark)), table)
    assert_same_rows(read_table(spark, table).collect(), duck_rows(lake, table_build.PARTITION_OVERWRITE_CHECK_SQL))


def test_refresh(spark, lake, tmp_dir):
    folder = LakeFolder(lake)
    table = stored_copy(spark, lake, tmp_dir)
    figures = table_build.refresh_month(
        spark, folder.raw_batches(spark), folder.listing(spark), f"{tmp_dir}/landing", table, ["01", "02", "03", "04", "05"]
    )
    assert_same_rows(figures.collect(), duck_rows(lake, table_build.MONTHLY_REFRESH_CHECK_SQL))


def test_periods_spanning_years_are_refused(spark, lake, tmp_dir):
    import datetime as dt

    folder = LakeFolder(lake)
    with pytest.raises(ValueError, match="more than one year"):
        table_build.load_landed_batches(
            spark, folder.raw_batches(spark), folder.listing(spark), f"{tmp_dir}/t", Period(dt.date(2022, 12, 1), dt.date(2023, 2, 1))
        )


def test_months_are_published_by_volume(spark, lake, tmp_dir):
    folder, table = LakeFolder(lake), stored_copy(spark, lake, tmp_dir)
    new_trips = clean_batches([spark.read.parquet(folder.path("trip_records"))])
    found = publishing.publish_checked(new_trips, table, f"{tmp_dir}/held").collect()
    assert_same_rows(found, duck_rows(lake, publishing.PUBLISHED_MONTHS_CHECK_SQL))


def test_stray_trips_do_not_replace_a_full_month(spark, tmp_dir):
    """Made-up trips: March is full and gets one stray trip, April gets exactly half, May is new and June gets nothing."""

    def trips(vendor, **months):
        rows = [(vendor, 1.0, 9.5, f"2023-{m[1:]}-02 10:00:00") for m, n in months.items() for _ in range(n)]
        frame = spark.createDataFrame(rows, "vendor_id int, passenger_count double, total_amount double, at string")
        at = "cast(at as timestamp_ntz)"
        return frame.selectExpr("vendor_id", "passenger_count", "total_amount", f"{at} pickup_datetime", f"{at} dropoff_datetime",
                                "year(at) trip_year", "month(at) trip_month", "hour(at) pickup_hour")

    table, held = f"{tmp_dir}/trip_table", f"{tmp_dir}/held"
    write_partitions(trips(1, m03=4, m04=4, m06=3), table, mode="new")
    new_trips = trips(2, m03=1, m04=2, m05=1)
    for stored_april, stored_may in ((4, 0), (2, 1)):
        found = {x.trip_month: tuple(x)[2:] for x in publishing.publish_checked(new_trips, table, held).collect()}
        assert found == {
            3: (4, 1, "held", 4), 4: (stored_april, 2, "published", 2), 5: (stored_may, 1, "published", 1), 6: (3, 0, "untouched", 3)
        }
        months = sorted((x.trip_month, x.vendor_id) for x in read_table(spark, table).collect())
        assert months == [(3, 1)] * 4 + [(4, 2)] * 2 + [(5, 2)] + [(6, 1)] * 3
        assert [(x.trip_month, x.vendor_id) for x in read_table(spark, held).collect()] == [(3, 2)]
