"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

from farebox.plans import answers, trips
from farebox.plans.lake import LakeFolder
from farebox.plans.table_build import landed_rows
from farebox.sources import landing


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dashboard_reads_the_table_once(spark, lake_dir):
    p = plan(answers.dashboard_summary(spark, lake_dir))
    tree = p.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_business_answers_read_the_table_once(spark, lake_dir):
    tree = plan(answers.business_answers(spark, lake_dir)).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_period_and_rules_reach_the_parquet_scan(spark, lake_dir):
    p = plan(trips.clean_trips(spark, lake_dir))
    scans = p.split("Scan parquet ")[1:]
    base_scan = [s for s in scans if "trip_records.parquet" in s][0].split("\n\n")[0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)" in base_scan
    assert "LessThan(tpep_pickup_datetime,2023-06-01T00:00)" in base_scan
    assert "IsNotNull(total_amount)" in base_scan
    assert "trip_distance" not in base_scan


def test_date_time_text_is_parsed_once(spark, lake_dir):
    optimized = trips.clean_trips(spark, lake_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("RLIKE(tpep_pickup_datetime") == 1 and optimized.count("RLIKE(tpep_dropoff_datetime") == 1


def test_cleaning_stays_in_the_jvm(spark, lake_dir):
    p = plan(trips.clean_trips(spark, lake_dir))
    assert "Python" not in p and "ArrowEvalPython" not in p and "Exchange" not in p


def test_landed_files_are_a_broadcast_semi_join(spark, lake_dir):
    lake = LakeFolder(lake_dir)
    inventory = landing.parquet_inventory(lake.listing(spark), 2023)
    p = plan(landed_rows(lake.raw_batches(spark), inventory)[0])
    assert "BroadcastHashJoin" in p and "LeftSemi" in p


def test_monthly_mean_is_one_partial_aggregate(spark, lake_dir):
    p = plan(answers.monthly_avg_amount(spark, lake_dir))
    tree = p.split("\n\n")[0]
    assert tree.count("HashAggregate") == 2 and "partial_sum" in p
