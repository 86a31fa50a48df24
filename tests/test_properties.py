"""Laws that hold for any input: every raw row is kept or rejected once, counts agree."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators import quality, reports
from farebox.operators.conform import conform
from farebox.plans import answers
from farebox.plans.trips import clean_batches, rejected_rows
from farebox.schema import CLEAN_COLUMNS

RAW_SCHEMA = (
    "VendorID bigint, passenger_count double, total_amount double, "
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, source_file string"
)

moments = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2022, 11, 1), max_value=dt.datetime(2023, 7, 1)),
    st.sampled_from([dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1), dt.datetime(2023, 5, 31, 23, 59, 59)]),
)
numbers = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 1.0, 2.0, 6.0]), st.integers(-500, 50_000).map(lambda c: c / 100))
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from([1, 2, 6])),
        numbers,
        numbers,
        moments,
        moments,
        st.sampled_from(["year=2023/month=01/a.parquet", "year=2023/month=02/b.parquet"]),
    ),
    min_size=0,
    max_size=40,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows)
def test_rows_are_kept_or_rejected_once(spark, data):
    raw = spark.createDataFrame(data, RAW_SCHEMA)
    conformed = conform(raw, keep=["source_file"])
    clean = clean_batches([raw]).count()
    rejected = rejected_rows(conformed).collect()
    assert clean + len(rejected) == len(data)
    listed = Counter(rule for r in rejected for rule in r.failed_rules)
    report = dict(quality.quality_report(conformed, quality.trip_rules()).collect())
    assert all(listed.get(rule, 0) == n for rule, n in report.items())


@SETTINGS
@given(data=rows)
def test_dashboard_agrees_with_each_report(spark, data):
    trips = clean_batches([spark.createDataFrame(data, RAW_SCHEMA)]).select(*CLEAN_COLUMNS)
    figures = {(r.report, r.bucket): r.value for r in answers.dashboard_figures(trips).collect()}
    total = reports.row_count(trips).first()[0]
    assert figures.get(("total_records", None)) == float(total)
    counts = dict(answers.monthly_trip_count_of(trips).collect())
    assert sum(counts.values()) == total
    assert {b: v for (r, b), v in figures.items() if r == "monthly_trip_count"} == {k: float(v) for k, v in counts.items()}
    means = dict(answers.monthly_avg_amount_of(trips).collect())
    assert {b: v for (r, b), v in figures.items() if r == "monthly_avg_amount"} == means
    hourly = dict(answers.hourly_avg_passengers_of(trips).collect())
    assert {b: v for (r, b), v in figures.items() if r == "hourly_avg_passengers"} == hourly


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, data, parts):
    raw = spark.createDataFrame(data, RAW_SCHEMA)
    one = sorted(clean_batches([raw.coalesce(1)]).collect(), key=str)
    many = sorted(clean_batches([raw.repartition(parts)]).collect(), key=str)
    assert one == many
    a = answers.monthly_avg_amount_of(clean_batches([raw.coalesce(1)])).collect()
    b = answers.monthly_avg_amount_of(clean_batches([raw.repartition(parts)])).collect()
    assert a == b
