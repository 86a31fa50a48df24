"""Grouped report operators on small inputs built here, odd rows included."""

import math

from farebox.operators import reports


def test_null_keys_form_their_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1, 2.0)], "vendor_id int, x double")
    got = reports.means_by(df, ["vendor_id"], [("x", "avg_x")]).collect()
    assert [(r.vendor_id, r.trip_count, r.avg_x) for r in got] == [(None, 2, 2.0), (1, 1, 2.0)]


def test_null_measures_are_skipped_but_rows_counted(spark):
    df = spark.createDataFrame([(1, None), (1, 4.0), (2, None)], "k int, x double")
    got = reports.mean_by(df, ["k"], "x", "avg_x", count_alias="n").collect()
    assert [(r.k, r.n, r.avg_x) for r in got] == [(1, 2, 4.0), (2, 1, None)]


def test_empty_input_gives_no_groups_and_zero_total(spark):
    df = spark.createDataFrame([], "k int, x double")
    assert reports.count_by(df, ["k"]).collect() == []
    assert reports.row_count(df).first()[0] == 0


def test_quantiles_are_values_of_the_group_near_their_rank(spark):
    values = [float(v) for v in range(1, 1001)] + [5.0] * 200
    df = spark.createDataFrame([(1, v) for v in values], "k int, x double")
    row = reports.approx_quantiles_by(df, ["k"], "x", [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]).first()
    ordered = sorted(values)
    n = len(ordered)
    assert row.trip_count == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        positions = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n


def test_time_ranges(spark):
    import datetime as dt

    rows = [(2023, dt.datetime(2023, 5, 1, 8)), (2023, dt.datetime(2023, 5, 3, 9)), (2022, dt.datetime(2022, 1, 1))]
    df = spark.createDataFrame(rows, "y int, t timestamp_ntz")
    got = reports.time_ranges_by(df, ["y"], "t", "first", "last").collect()
    assert [(r.y, r.trip_count, r.first, r.last) for r in got] == [
        (2022, 1, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1)),
        (2023, 2, dt.datetime(2023, 5, 1, 8), dt.datetime(2023, 5, 3, 9)),
    ]


def test_duplicate_report_compares_whole_rows(spark):
    from farebox.operators import audit

    rows = [
        ("a", 1, None, 2.5),
        ("a", 1, None, 2.5),
        ("a", None, 1, 2.5),
        ("a", 2, 3, None),
        ("b", 2, 3, None),
        ("b", 2, 3, None),
        ("b", 2, 3, None),
        (None, 5, 5, 5.0),
        (None, 5, 5, 5.0),
    ]
    df = spark.createDataFrame(rows, "source_file string, x int, y int, z double")
    want = {("a", 4, 3, 1), ("b", 3, 1, 2), (None, 2, 1, 1)}
    assert {tuple(r) for r in audit.repeated_rows_by_file(df).collect()} == want


def test_command_line_runs_a_job(spark, lake_dir, tmp_dir, capsys):
    from farebox.__main__ import JOBS, main

    assert {"clean_trips", "dashboard_summary", "stream_clean_trips", "land_monthly_files"} <= set(JOBS)
    main(["quality_report", lake_dir])
    assert "pickup_in_period" in capsys.readouterr().out
    main(["monthly_trip_count", lake_dir, "--output", f"{tmp_dir}/counts"])
    assert spark.read.parquet(f"{tmp_dir}/counts").count() == 12


def test_dashboard_has_figures_and_a_preview(spark, lake_dir):
    from farebox.plans import answers
    from farebox.plans.lake import LakeFolder

    page = answers.dashboard(LakeFolder(lake_dir).trips(spark), preview_rows=100)
    assert page.preview.count() == 100 and "pickup_datetime" in page.preview.columns
    assert page.figures.where("report = 'total_records'").count() == 1
