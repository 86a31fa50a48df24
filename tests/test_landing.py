"""Landing-zone decisions over listings, and real copies from file:// sources."""

import datetime as dt
import filecmp
import os

import pytest

from farebox.schema import Period
from farebox.sources import landing

NOW = dt.datetime(2023, 7, 1)


def listing(spark, *entries):
    return spark.createDataFrame([(p, s, NOW) for p, s in entries], landing.LISTING_SCHEMA)


def test_manifest_of_a_period(spark):
    rows = landing.manifest(spark, Period(dt.date(2022, 11, 1), dt.date(2023, 2, 1)), "https://example.test/data/").collect()
    assert [(r.year, r.month) for r in rows] == [(2022, 11), (2022, 12), (2023, 1)]
    assert rows[2].file_name == "yellow_tripdata_2023-01.parquet"
    assert rows[2].url == "https://example.test/data/yellow_tripdata_2023-01.parquet"
    assert rows[2].relative_path == "year=2023/month=01/yellow_tripdata_2023-01.parquet"


def test_pending_ignores_partial_and_hidden_names(spark):
    landed = listing(
        spark,
        ("year=2023/month=01/yellow_tripdata_2023-01.parquet", 0),
        ("year=2023/month=02/yellow_tripdata_2023-02.parquet.part", 100),
        ("year=2023/month=03/.yellow_tripdata_2023-03.parquet.crc", 10),
        ("year=2023/month=04/YELLOW_TRIPDATA_2023-04.PARQUET", 10),
    )
    todo = landing.pending(landing.manifest(spark, Period.months(2023, 1, 4)), landed).collect()
    assert sorted(r.month for r in todo) == [2, 3, 4]


def test_inventory_of_a_year(spark):
    landed = listing(
        spark,
        ("year=2023/month=02/b.parquet", 5),
        ("year=2023/month=01/a.parquet", 0),
        ("year=2022/month=12/c.parquet", 5),
        ("year=2023/month=01/a.parquet.part", 5),
        ("year=2023/_SUCCESS", 0),
        ("year=2023/month=01/nested/d.parquet", 5),
    )
    rows = landing.parquet_inventory(landed, 2023).collect()
    assert [(r.path, r.size_bytes, r.year, r.month) for r in rows] == [
        ("year=2023/month=01/a.parquet", 0, 2023, 1),
        ("year=2023/month=02/b.parquet", 5, 2023, 2),
    ]
    with pytest.raises(FileNotFoundError, match="year=2021/"):
        landing.require_files(landing.parquet_inventory(landed, 2021), 2021)


def test_interrupted_downloads(spark):
    landed = listing(
        spark,
        ("year=2023/month=01/a.parquet.part", 10),
        ("year=2023/month=01/a.parquet", 7),
        ("year=2023/month=02/b.parquet.part", 0),
        ("year=2023/month=03/c.parquet", 0),
    )
    got = {r.path: (r.reason, r.target_path, r.target_landed) for r in landing.interrupted_downloads(landed).collect()}
    assert got == {
        "year=2023/month=01/a.parquet.part": ("partial", "year=2023/month=01/a.parquet", True),
        "year=2023/month=02/b.parquet.part": ("partial", "year=2023/month=02/b.parquet", False),
        "year=2023/month=03/c.parquet": ("empty", "year=2023/month=03/c.parquet", False),
    }


def make_source(folder, months):
    """A stand-in download site holding made-up monthly files."""
    os.makedirs(folder, exist_ok=True)
    for m in months:
        with open(f"{folder}/yellow_tripdata_2023-{m:02d}.parquet", "wb") as f:
            f.write(os.urandom(3_000_000 + m))
    return "file://" + folder


def test_land_copies_bytes_and_reruns_skip(spark, tmp_dir):
    source = make_source(f"{tmp_dir}/source", [1, 2, 3])
    root = f"{tmp_dir}/landing"
    os.makedirs(f"{root}/year=2023/month=01")
    with open(f"{root}/year=2023/month=01/yellow_tripdata_2023-01.parquet", "wb") as f:
        f.write(b"already here")
    requested = landing.manifest_for_months(spark, 2023, ["01", "02", "03", "02"], source)
    report = landing.land_months(requested, landing.list_landing(spark, root), root).collect()
    assert [(r.month, r.action) for r in report] == [(1, "skipped"), (2, "landed"), (3, "landed")]
    for m in (2, 3):
        name = f"yellow_tripdata_2023-{m:02d}.parquet"
        assert filecmp.cmp(f"{tmp_dir}/source/{name}", f"{root}/year=2023/month={m:02d}/{name}", shallow=False)
    assert open(f"{root}/year=2023/month=01/yellow_tripdata_2023-01.parquet", "rb").read() == b"already here"
    assert not [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".part")]
    again = landing.land_months(requested, landing.list_landing(spark, root), root).collect()
    assert {r.action for r in again} == {"skipped"}


def test_failed_copy_stops_the_run_and_leaves_no_file(spark, tmp_dir):
    source = make_source(f"{tmp_dir}/source", [1])
    root = f"{tmp_dir}/landing"
    requested = landing.manifest_for_months(spark, 2023, ["01", "02"], source)
    with pytest.raises(Exception):
        landing.land_months(requested, landing.list_landing(spark, root), root)
    assert not os.path.exists(f"{root}/year=2023/month=02/yellow_tripdata_2023-02.parquet")
    leftovers = [f for _, _, fs in os.walk(root) for f in fs if f.startswith(".") and "2023-02" in f]
    assert leftovers == []


def test_listing_of_a_missing_root_is_empty(spark, tmp_dir):
    assert landing.list_landing(spark, f"{tmp_dir}/nothing-here").count() == 0


def test_listing_keeps_empty_and_hidden_files(spark, tmp_dir):
    root = f"{tmp_dir}/landing"
    files = {
        "year=2023/month=01/yellow_tripdata_2023-01.parquet": b"PAR1",
        "year=2023/month=02/yellow_tripdata_2023-02.parquet": b"",
        "year=2023/month=03/yellow_tripdata_2023-03.parquet.part": b"12",
        "year=2023/month=03/.yellow_tripdata_2023-03.parquet.crc": b"c",
        "year=2023/_SUCCESS": b"",
        "README.txt": b"made up for the test",
    }
    for rel, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "wb") as f:
            f.write(content)
    listed = landing.list_landing(spark, root)
    assert {(r.path, r.size_bytes) for r in listed.collect()} == {(p, len(c)) for p, c in files.items()}
    inventory = [r.path for r in landing.parquet_inventory(listed, 2023).collect()]
    assert inventory == [
        "year=2023/month=01/yellow_tripdata_2023-01.parquet",
        "year=2023/month=02/yellow_tripdata_2023-02.parquet",
    ]
    leftovers = {r.path: r.reason for r in landing.interrupted_downloads(listed).collect()}
    assert leftovers == {
        "year=2023/month=02/yellow_tripdata_2023-02.parquet": "empty",
        "year=2023/month=03/yellow_tripdata_2023-03.parquet.part": "partial",
    }


def _brute_force(files: dict[str, int], year: int):
    import re

    inventory = sorted(
        (p, s, int(m.group(1)), int(m.group(2)))
        for p, s in files.items()
        if (m := re.fullmatch(r"year=(\d{4})/month=(\d{2})/[^/]+\.parquet", p)) and int(m.group(1)) == year
    )
    leftovers = {}
    for p, s in files.items():
        if p.endswith(".part"):
            target = p[: -len(".part")]
            leftovers[p] = ("partial", target, files.get(target, 0) > 0 and target in files)
        elif p.endswith(".parquet") and s == 0:
            leftovers[p] = ("empty", p, False)
    return inventory, leftovers


def test_landing_decisions_match_a_brute_force(spark, tmp_dir):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    names = st.sampled_from(
        ["yellow_tripdata_2023-01.parquet", "a.parquet", "a.parquet.part", "notes.txt", "_SUCCESS", ".x.parquet.crc", "B.PARQUET"]
    )
    folders = st.sampled_from(["year=2023/month=01", "year=2023/month=02", "year=2022/month=12", "year=2023", "year=2023/month=1"])
    trees = st.dictionaries(st.tuples(folders, names).map("/".join), st.sampled_from([0, 3]), max_size=8)
    counter = iter(range(10_000))

    @settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(files=trees)
    def check(files):
        root = f"{tmp_dir}/tree-{next(counter)}"
        os.makedirs(root)
        for rel, size in files.items():
            os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
            with open(f"{root}/{rel}", "wb") as f:
                f.write(b"x" * size)
        listed = landing.list_landing(spark, root)
        inventory, leftovers = _brute_force(files, 2023)
        got_inventory = [tuple(r) for r in landing.parquet_inventory(listed, 2023).collect()]
        assert got_inventory == inventory
        got = {r.path: (r.reason, r.target_path, r.target_landed) for r in landing.interrupted_downloads(listed).collect()}
        assert got == leftovers

    check()


def test_a_download_cut_off_early_is_an_error():
    import io

    from farebox.sources.landing import copy_response

    class Response(io.BytesIO):
        headers = {"Content-Length": "1000"}

    with pytest.raises(OSError, match="400 of 1000"):
        copy_response(Response(b"x" * 400), io.BytesIO(), 64)
    assert copy_response(Response(b"x" * 1000), io.BytesIO(), 64) == 1000
