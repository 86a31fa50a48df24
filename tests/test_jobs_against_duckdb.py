"""Every job with a DuckDB statement of its result, on the regular and the odd tables."""

import pytest

from farebox.plans import answers, inspection, landing, resent, trips, zones
from farebox.streaming import jobs as streams

from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (trips.clean_trips, trips.CLEAN_TRIPS_CHECK_SQL, False),
    (trips.partitioned_write, trips.CLEAN_TRIPS_CHECK_SQL, False),
    (trips.conform_schema, trips.CONFORMED_DRIFTED_CHECK_SQL, False),
    (trips.drift_scan, trips.CONFORMED_TRIPS_CHECK_SQL, False),
    (trips.quality_report, trips.QUALITY_REPORT_CHECK_SQL, True),
    (trips.rejected_trips, trips.REJECTED_TRIPS_CHECK_SQL, False),
    (trips.file_row_counts, trips.FILE_ROW_COUNTS_CHECK_SQL, False),
    (trips.cross_month_trips, trips.CROSS_MONTH_TRIPS_CHECK_SQL, False),
    (trips.duplicate_trips_report, trips.DUPLICATE_TRIPS_CHECK_SQL, False),
    (trips.unreadable_timestamps, trips.UNREADABLE_TIMESTAMPS_CHECK_SQL, False),
    (trips.kept_anomalies_report, trips.KEPT_ANOMALIES_CHECK_SQL, True),
    (answers.table_scan, answers.TABLE_ROWS_CHECK_SQL, False),
    (answers.total_records, answers.TOTAL_RECORDS_CHECK_SQL, True),
    (answers.monthly_avg_amount, answers.MEAN_AMOUNT_BY_MONTH_CHECK_SQL, True),
    (answers.monthly_avg_amount_sql, answers.MEAN_AMOUNT_BY_MONTH_2023_CHECK_SQL, True),
    (answers.hourly_avg_passengers, answers.MEAN_PASSENGERS_BY_HOUR_CHECK_SQL, True),
    (answers.hourly_avg_passengers_sql, answers.MEAN_PASSENGERS_BY_HOUR_CHECK_SQL, True),
    (answers.monthly_trip_count, answers.TRIPS_BY_MONTH_CHECK_SQL, True),
    (answers.business_answers, answers.BUSINESS_ANSWERS_CHECK_SQL, True),
    (answers.dashboard_summary, answers.DASHBOARD_FIGURES_CHECK_SQL, False),
    (answers.hourly_avg_passengers_by_month, answers.PASSENGERS_BY_YEAR_MONTH_HOUR_CHECK_SQL, True),
    (answers.monthly_avg_amount_by_year, answers.AMOUNT_BY_YEAR_MONTH_CHECK_SQL, True),
    (answers.monthly_vendor_summary, answers.VENDOR_MONTH_SUMMARY_CHECK_SQL, False),
    (answers.partition_row_counts, answers.PARTITION_RANGES_CHECK_SQL, True),
    (answers.report_summary, answers.REPORT_SUMMARY_CHECK_SQL, True),
    (answers.month_slice, answers.MAY_2023_ROWS_CHECK_SQL, False),
    (answers.sql_report, answers.TRIPS_AND_AMOUNT_BY_MONTH_2023_CHECK_SQL, True),
    (zones.outlying_amounts, zones.OUTLYING_AMOUNTS_CHECK_SQL, False),
    (zones.zone_demand_profile, zones.ZONE_DEMAND_CHECK_SQL, False),
    (resent.resent_file_changes, resent.RESENT_FILE_CHANGES_CHECK_SQL, False),
    (resent.monthly_avg_amount_net_of_refunds, resent.NET_OF_REFUNDS_CHECK_SQL, False),
    (inspection.reconcile_trip_table, inspection.RECONCILED_TABLE_CHECK_SQL, False),
    (landing.pending_files, landing.PENDING_FILES_CHECK_SQL, False),
    (landing.land_monthly_files, landing.LAND_MONTHLY_FILES_CHECK_SQL, True),
    (landing.landing_inventory, landing.LANDING_INVENTORY_CHECK_SQL, True),
    (landing.interrupted_downloads, landing.INTERRUPTED_DOWNLOADS_CHECK_SQL, False),
]

STREAM_CASES = [
    (streams.stream_clean_trips, trips.CLEAN_TRIPS_CHECK_SQL, False),
    (streams.stream_rejected_trips, trips.REJECTED_TRIPS_CHECK_SQL, False),
    (streams.stream_quality_report, trips.QUALITY_REPORT_CHECK_SQL, False),
    (streams.stream_landing_inventory, landing.ALL_YEARS_INVENTORY_CHECK_SQL, False),
]


@pytest.mark.parametrize("job, sql, ordered", CASES + STREAM_CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_duckdb(spark, lake_dir, job, sql, ordered):
    assert_same_rows(job(spark, lake_dir).collect(), duck_rows(lake_dir, sql), ordered)


ODD_CASES = [c for c in CASES if c[0] not in (landing.land_monthly_files, landing.landing_inventory)]


@pytest.mark.parametrize("job, sql, ordered", ODD_CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_duckdb_on_odd_tables(spark, odd_dir, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(odd_dir, sql), ordered)
