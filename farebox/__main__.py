"""Run one job over a lake folder and show or save its result.

    python -m farebox clean_trips /data/lake --rows 20
    python -m farebox quality_report /data/lake
    python -m farebox monthly_avg_amount /data/lake --output /data/reports/q1 --format parquet
    python -m farebox stream_clean_trips /data/lake --folder /data/streams/clean

The commands that keep the trip table work on real folders:

    python -m farebox land /data/landing --months 2023-01 2023-05
    python -m farebox build /data/landing --table /data/trips --months 2023-01 2023-05
    python -m farebox refresh /data/landing --table /data/trips --months 2023-01 2023-05

The session comes from ``SparkSession.builder``, so ``spark-submit`` settings
(master, executors, ``spark.checkpoint.dir``) apply as usual.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import answers, demand, inspection, landing, resent, summaries, table_build, traffic, trips, zones
from farebox.schema import Period
from farebox.sources.landing import DEFAULT_SOURCE_URL, land_months, list_landing, manifest
from farebox.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module, names in (
        (
            trips,
            "clean_trips strict_clean_trips conform_schema drift_scan quality_report rejected_trips file_row_counts "
            "cross_month_trips duplicate_trips_report unreadable_timestamps kept_anomalies_report partitioned_write",
        ),
        (
            answers,
            "table_scan total_records monthly_avg_amount monthly_avg_amount_fast monthly_avg_amount_sql "
            "hourly_avg_passengers hourly_avg_passengers_sql monthly_trip_count business_answers dashboard_summary "
            "report_summary hourly_avg_passengers_by_month monthly_avg_amount_by_year monthly_vendor_summary "
            "approx_amount_quantiles_by_month partition_row_counts month_slice preview sql_report",
        ),
        (resent, "resent_file_changes monthly_avg_amount_net_of_refunds"),
        (inspection, "profile_raw_files reconcile_trip_table"),
        (zones, "outlying_amounts zone_demand_profile"),
        (traffic, "trips_in_progress zone_turnaround"),
        (summaries, "refreshed_month_figures routes_by_any_period"),
        (demand, "zone_flow_rank demand_shifts"),
        (landing, "land_monthly_files pending_files landing_inventory interrupted_downloads"),
        (
            streams,
            "stream_clean_trips stream_rejected_trips stream_monthly_trip_count stream_monthly_avg_amount "
            "stream_hourly_avg_passengers stream_quality_report stream_windowed_trip_counts stream_landing_inventory "
            "stream_demand_alerts stream_file_corrections",
        ),
    )
    for name in names.split()
}


def _period(months: list[str]) -> Period:
    (year, first), (last_year, last) = (map(int, x.split("-")) for x in (months[0], months[-1]))
    if year != last_year:
        raise SystemExit("--months must lie in one year")
    return Period.months(year, first, last)


def _land(spark: SparkSession, root: str, args: argparse.Namespace) -> DataFrame:
    """Fetch the files of the months that have not landed yet."""
    wanted = manifest(spark, _period(args.months), args.source)
    return land_months(wanted, list_landing(spark, root), root)


def _build(spark: SparkSession, root: str, args: argparse.Namespace) -> DataFrame:
    """Rebuild the table's partitions of these months from the landed files."""
    loaded = table_build.load_landing_zone(spark, root, args.table, _period(args.months), strict=args.strict)
    return answers.monthly_trip_count_of(loaded.table)


def _refresh(spark: SparkSession, root: str, args: argparse.Namespace) -> DataFrame:
    """Land, rebuild, and report the dashboard's figures."""
    _land(spark, root, args)
    return answers.dashboard_figures(table_build.load_landing_zone(spark, root, args.table, _period(args.months)).table)


TABLE_COMMANDS = {"land": _land, "build": _build, "refresh": _refresh}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m farebox", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=[*TABLE_COMMANDS, *sorted(JOBS)])
    parser.add_argument("lake_dir", help="folder holding the lake's tables; for land, build and refresh the landing zone")
    parser.add_argument("--table", help="folder of the trip table, for build and refresh")
    parser.add_argument("--months", nargs="+", default=["2023-01", "2023-05"], help="first and last month, as YYYY-MM")
    parser.add_argument("--strict", action="store_true", help="build: fail on any date-time that cannot be read")
    parser.add_argument("--source", default=DEFAULT_SOURCE_URL, help="address of the monthly files, for land and refresh")
    parser.add_argument("--folder", help="where a streaming job keeps its output and progress between runs")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no --output is given")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --output")
    args = parser.parse_args(argv)
    if args.job in ("build", "refresh") and not args.table:
        parser.error(f"{args.job} needs --table")

    spark = SparkSession.builder.appName(f"farebox {args.job}").getOrCreate()
    if args.job in TABLE_COMMANDS:
        result = TABLE_COMMANDS[args.job](spark, args.lake_dir, args)
    elif args.folder and args.job.startswith("stream_"):
        result = JOBS[args.job](spark, args.lake_dir, folder=args.folder)
    else:
        result = JOBS[args.job](spark, args.lake_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
