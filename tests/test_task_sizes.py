"""More rows take more tasks, so that no task has to hold a growing share of a table."""

from farebox.operators import audit
from farebox.plans import inspection
from farebox.plans.lake import LakeFolder
from farebox.plans.resent import file_changes
from farebox.sources import lake


def _largest_deal(monkeypatch, frame, run) -> int:
    dealt, plain = [0], type(frame).repartition
    monkeypatch.setattr(type(frame), "repartition", lambda self, n, *columns: dealt.append(n) or plain(self, n, *columns))
    run()
    monkeypatch.undo()
    return max(dealt)


def test_comparing_tables_takes_more_tasks_for_more_rows(spark, monkeypatch):
    frame = spark.range(2_000).selectExpr("id % 500 as x")
    monkeypatch.setattr(audit, "ROWS", 100)
    found = []
    assert _largest_deal(monkeypatch, frame, lambda: found.extend(audit.compared(frame, frame.limit(500), ["x"]).collect())) == 25
    assert len(found) == 500 and sum(x["n_left"] for x in found) == 2_000


def test_profiling_a_file_takes_more_tasks_for_more_rows(spark, monkeypatch):
    frame = spark.range(2_000).selectExpr("'a' as source_file", "id % 500 as x")
    monkeypatch.setattr(inspection, "ROWS", 100)
    found = []
    assert _largest_deal(monkeypatch, frame, lambda: found.extend(inspection.column_profile(frame).collect())) == 20
    assert [(x["row_count"], x["distinct_count"]) for x in found] == [(2_000, 500)]


def test_writing_partitions_holds_no_rows_back_however_many_shuffle_partitions_are_set(spark, monkeypatch, tmp_dir):
    frame, dealt = spark.range(2_000).selectExpr("id", "id % 5 as month"), []
    plain = type(frame).hint
    monkeypatch.setattr(type(frame), "hint", lambda self, name, *values: dealt.append(values) or plain(self, name, *values))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1000", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert lake.write_partitions(frame, f"{tmp_dir}/{n}", ["month"], mode="new") == 2_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Spark sorts the rows of a task in memory if it sends them to more than 200 partitions.
    assert dealt == [(200, "month"), (8, "month")]
    assert spark.read.parquet(f"{tmp_dir}/1000").groupBy("month").count().where("count = 400").count() == 5


def test_rows_of_a_file_are_not_gathered_to_compare_its_versions(spark, lake_dir, capsys):
    folder, setting = LakeFolder(lake_dir), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with a table that is too large to be broadcast
    try:
        file_changes(folder.raw_batches(spark), folder.resent(spark)).explain()
    finally:
        spark.conf.set(setting, before)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
