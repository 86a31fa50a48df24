"""Traffic, demand and stored summaries against DuckDB, brute force and their own laws."""

import math

import numpy as np
import pytest

from farebox.operators.flow_rank import flow_rank
from farebox.operators.levels import cut_into_levels
from farebox.plans import demand, summaries, traffic
from farebox.plans.lake import LakeFolder
from farebox.plans.zones import TRIPS_WITH_ZONES_CHECK_SQL
from farebox.sources.storage import new_work_dir
from farebox.streaming import jobs as streams

from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (traffic.trips_in_progress, traffic.TRIPS_IN_PROGRESS_CHECK_SQL),
    (traffic.zone_turnaround, traffic.ZONE_TURNAROUND_CHECK_SQL),
    (summaries.refreshed_month_figures, summaries.REFRESHED_FIGURES_CHECK_SQL),
    (streams.stream_demand_alerts, streams.STREAM_DEMAND_ALERTS_CHECK_SQL),
    (streams.stream_file_corrections, streams.STREAM_FILE_CORRECTIONS_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_duckdb(spark, data_root, job, sql, folder):
    if not (data_root / folder).is_dir():
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, str(data_root / folder)).collect(), duck_rows(str(data_root / folder), sql))


TRIPS = "pickup_zone long, dropoff_zone long, pickup_datetime string, dropoff_datetime string"


def trips_of(spark, rows):
    frame = spark.createDataFrame(rows, TRIPS)
    return frame.selectExpr("pickup_zone", "dropoff_zone", "cast(pickup_datetime as timestamp_ntz) pickup_datetime", "cast(dropoff_datetime as timestamp_ntz) dropoff_datetime")


def test_trips_count_from_pickup_to_dropoff(spark):
    """A trip over midnight, one within a minute, one that ends before it starts and one beyond the period."""
    rows = [
        (1, 1, "2023-01-01 23:58:00", "2023-01-02 00:01:00.5"),
        (1, 1, "2023-01-01 10:00:01", "2023-01-01 10:00:59"),
        (1, 1, "2023-01-01 12:00:00", "2023-01-01 11:00:00"),
        (1, 1, "2023-05-31 23:58:30", "2024-01-01 00:00:00"),
    ]
    found = {str(x.minute_start): x.trips_under_way for x in traffic.under_way(trips_of(spark, rows)).where("trips_under_way > 0").collect()}
    midnight = ["2023-01-01 23:58:00", "2023-01-01 23:59:00", "2023-01-02 00:00:00", "2023-01-02 00:01:00"]
    assert found == dict.fromkeys([*midnight, "2023-05-31 23:59:00"], 1)


def test_next_pickup_is_found_in_later_hours(spark):
    rows = [
        (7, 5, "2023-01-01 08:00:00", "2023-01-01 08:30:00"),
        (5, 5, "2023-01-01 08:29:59", "2023-01-01 08:29:59"),
        (5, 6, "2023-01-03 01:00:00", "2023-01-03 01:10:00"),
        (6, 7, "2023-01-03 01:10:00", "2023-01-03 01:20:00"),
    ]
    found = {(x.zone, x.dropoff_hour): tuple(x)[2:] for x in traffic.waits_in_zone(trips_of(spark, rows)).collect()}
    assert found == {(5, 8): (1, 1, 40.5 * 60), (6, 1): (1, 1, 0.0), (7, 1): (1, 0, None)}


def test_a_second_refresh_changes_nothing(spark, lake_dir):
    lake, stored = LakeFolder(lake_dir), new_work_dir(spark, "figures-test")
    first, second = (summaries.refreshed_month_figures(spark, lake_dir, stored) for stored in [_stored_figures(spark, lake, stored), stored])
    after = [(x.trip_year, x.trip_month, x.trip_count, x.avg_total_amount) for x in first.collect()]
    rows = second.collect()
    assert sorted(after) == sorted((x.trip_year, x.trip_month, x.trip_count, x.avg_total_amount) for x in rows)
    assert all((x.old_trip_count, x.old_avg_total_amount) == (x.trip_count, x.avg_total_amount) for x in rows)


def _stored_figures(spark, lake, stored):
    for raw in lake.raw_batches(spark):
        summaries.write_partitions(summaries.file_figures(raw), stored, ["file_key"])
    return stored


def test_file_without_trips_leaves_the_figures(spark):
    """A made-up file loses its only trip when it is sent again."""
    columns = "VendorID int, passenger_count double, total_amount double, tpep_pickup_datetime string, tpep_dropoff_datetime string, source_file string"
    rows = [(1, 1.0, x, "2023-02-01 10:00:00", "2023-02-01 10:30:00", f"year=2023/month=02/{name}") for x, name in ((5.0, "a"), (math.nan, "a"), (7.0, "b"))]
    stored = new_work_dir(spark, "figures-test")
    summaries.write_partitions(summaries.file_figures(spark.createDataFrame(rows, columns)), stored, ["file_key"])
    resent = spark.createDataFrame([(1, 1.0, -7.0, *rows[2][3:])], columns)
    assert [tuple(x) for x in summaries.refresh_figures(resent, stored).collect()] == [(2023, 2, 3, 2, 6.0, 5.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routes_are_nearly_right(spark, data_root, folder):
    if not (data_root / folder).is_dir():
        pytest.skip(f"no {folder} tables")
    lake = str(data_root / folder)
    exact = {(a, b): n for a, b, n in duck_rows(lake, summaries.ROUTES_BY_PERIOD_SQL)}
    found = {(a, b): n for a, b, n in summaries.routes_by_any_period(spark, lake).collect()}
    assert found.keys() == exact.keys() and len(found) == 15
    assert all(abs(found[x] - exact[x]) <= math.ceil(exact[x] * 0.05) for x in exact)


def test_spans_without_trips_have_no_routes(spark):
    stored = new_work_dir(spark, "routes-test")
    summaries.store_routes(trips_of(spark, [(1, 2, "2023-02-01 08:00:00", "2023-02-01 08:30:00")] * 3), stored)
    found = {(a, b): n for a, b, n in summaries.routes_between(spark, stored).collect()}
    assert found == {(a, b): int(a <= 2 <= b) for a in range(1, 6) for b in range(a, 6)}


def plain_rank(flows):
    """Importances as the solution of their linear equations."""
    nodes = sorted({x for a, b, _ in flows for x in (a, b)})
    share = np.zeros((len(nodes), len(nodes)))
    for a, b, n in flows:
        share[nodes.index(a), nodes.index(b)] += n
    total = share.sum(axis=1, keepdims=True)
    share = np.where(total > 0, share / np.maximum(total, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * share.T, np.full(len(nodes), 0.15 / len(nodes)))))


def test_rank_solves_its_equations(spark, lake_dir):
    flows = [(1, 2, 5), (2, 3, 1), (2, 2, 2), (3, 9, 4), (4, 1, 1), (4, 2, 7)]
    found = dict(flow_rank(spark.createDataFrame(flows, "start long, end long, n long")).collect())
    expected = plain_rank(flows)
    assert found.keys() == expected.keys() and all(abs(found[x] - expected[x]) < 1e-10 for x in found)

    trips = duck_rows(lake_dir, f"SELECT pickup_zone, dropoff_zone, count(*) FROM ({TRIPS_WITH_ZONES_CHECK_SQL}) GROUP BY ALL")
    expected, rows = plain_rank(trips), demand.zone_flow_rank(spark, lake_dir).collect()
    assert {x.zone for x in rows} == expected.keys() and abs(sum(x.importance for x in rows) - 1) < 1e-9
    assert all(abs(x.importance - expected[x.zone]) < 1e-10 for x in rows)
    assert sum(x.pickups for x in rows) == sum(x.dropoffs for x in rows) == sum(n for *_, n in trips)


def test_rank_of_no_flows_is_empty(spark):
    assert flow_rank(spark.createDataFrame([], "start long, end long, n long")).collect() == []


def plain_levels(counts, shortest, penalty):
    """(cost, number of stretches) of the cheapest cut, by trying every last stretch."""
    best = {0: (0.0, 0)}
    for end in range(shortest, len(counts) + 1):
        tried = [(best[a][0] + ((counts[a:end] - counts[a:end].mean()) ** 2).sum() + penalty, best[a][1] + 1) for a in best if end - a >= shortest]
        best[end] = min(tried)
    return best[len(counts)]


def test_levels_cost_least():
    rng = np.random.default_rng(4)
    series = np.concatenate([rng.poisson(rng.choice([3, 9, 30], (40, 1)), (40, days)) for days in (20, 9, 31)], axis=1)
    series[0], series[1] = 5, np.repeat([2, 8], 30)
    penalty = 1.5 * np.log(60) * (np.diff(series, axis=1) ** 2).mean(axis=1)
    for counts, own, starts in zip(series, penalty, cut_into_levels(series, 7, penalty)):
        stretches = np.split(counts, starts[1:])
        assert starts[0] == 0 and min(map(len, stretches)) >= 7
        cost = sum(((x - x.mean()) ** 2).sum() + own for x in stretches)
        assert cost == pytest.approx(plain_levels(counts, 7, own)[0], rel=1e-9, abs=1e-9)
    assert cut_into_levels(series[:2], 7, penalty[:2]) == [[0], [0, 30]]


def test_demand_shifts_lie_between_levels(spark, lake_dir):
    daily = {}
    for zone, day, n in duck_rows(lake_dir, f"SELECT pickup_zone, CAST(pickup_datetime AS DATE) - DATE '2023-01-01', count(*) FROM ({TRIPS_WITH_ZONES_CHECK_SQL}) GROUP BY ALL"):
        daily.setdefault(zone, np.zeros(151, np.int64))[day] = n
    shifts = {}
    for x in demand.demand_shifts(spark, lake_dir).orderBy("pickup_zone", "shift_date").collect():
        shifts.setdefault(x.pickup_zone, []).append(((x.shift_date - demand.DEFAULT_PERIOD.start).days, x.avg_trips_before, x.avg_trips_after))
    for zone, counts in daily.items():
        own = shifts.get(zone, [])
        stretches = np.split(counts, [day for day, *_ in own])
        assert [(a, b) for _, a, b in own] == [(a.mean(), b.mean()) for a, b in zip(stretches, stretches[1:])]
        penalty = 1.5 * math.log(151) * (np.diff(counts) ** 2).mean()
        cost = sum(((x - x.mean()) ** 2).sum() + penalty for x in stretches)
        assert cost == pytest.approx(plain_levels(counts, 7, penalty)[0], rel=1e-9)


def test_streams_resume_with_their_state(spark, lake_dir, tmp_dir):
    """A second run on the same folder finds no new files and repeats or loses nothing."""
    first = streams.stream_file_corrections(spark, lake_dir, tmp_dir).collect()
    again = streams.stream_file_corrections(spark, lake_dir, tmp_dir).collect()
    assert_same_rows(again, first)
    assert first
