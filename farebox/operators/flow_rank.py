"""How often each node of a graph is passed by a walk that follows its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.storage import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder, so that each round starts from files and not from all rounds before."""
    path = new_work_dir(df.sparkSession, "flow-rank")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flow_rank(flows: DataFrame, follow: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """(node, importance) for every end of ``flows`` (start, end, n), with importances that add up to 1.

    With probability ``follow`` the walk takes an edge by its share of n, otherwise, and from nodes that
    no edge leaves, it goes to any node.  Rounds go on until the importances together change by
    no more than ``tolerance``; each shrinks the change by ``follow`` at least.
    """
    flows = flows.groupBy("start", "end").agg(F.sum("n").alias("n")).where("n > 0")
    leaving = flows.groupBy("start").agg(F.sum("n").alias("leaving"))
    shares = _stored(flows.join(leaving, "start").select("start", "end", (F.col("n") / F.col("leaving")).alias("share")))
    nodes = shares.select(F.col("start").alias("node"), F.lit(1).alias("leads_on")).union(shares.select("end", F.lit(0)))
    nodes = _stored(nodes.groupBy("node").agg((F.max("leads_on") == 0).alias("is_end")))
    n_nodes, n_ends = nodes.agg(F.count("*"), F.count_if("is_end")).first()
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("importance"))
    ranks, stranded, change = nodes.withColumn("importance", F.lit(1 / n_nodes)), n_ends / n_nodes, 1.0
    while change > tolerance:
        passed = ranks.join(shares, F.col("node") == F.col("start")).groupBy("end").agg(F.sum(F.col("importance") * F.col("share")).alias("passed"))
        anywhere = (1 - follow + follow * stranded) / n_nodes
        moved = ranks.join(passed, F.col("node") == F.col("end"), "left").select(
            "node",
            "is_end",
            (F.lit(anywhere) + follow * F.coalesce("passed", F.lit(0.0))).alias("importance"),
            F.col("importance").alias("before"),
        )
        ranks = _stored(moved)
        change, stranded = ranks.agg(F.sum(F.abs(F.col("importance") - F.col("before"))), F.coalesce(F.sum(F.when(F.col("is_end"), F.col("importance"))), F.lit(0.0))).first()
        ranks = ranks.drop("before")
    return ranks.select("node", "importance")
