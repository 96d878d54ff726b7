"""Connected components of a graph given as an edge table.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every step is one per-node
``min`` aggregate and one join, the number of rounds grows with log^2 of the
graph size whatever its diameter, and no node ever gathers its neighbours into
one record.

Both sides of every join are read from tables written under the session's
checkpoint folder. That cuts the lineage, so a lost executor's work restarts
from the last table, and it puts a plain shuffle below each side of the join,
the form in which adaptive execution splits the partition of a hot node. Nodes are
numbered in their order first, as numbers take far less room in shuffles than long IDs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import checkpoint_dir

MAX_ROUNDS = 64


class ComponentsDidNotConverge(RuntimeError):
    """Raised instead of returning partial labels."""


class _Tables:
    """Numbered tables of one run in a new folder under the checkpoint folder."""

    def __init__(self, spark):
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/components-{uuid.uuid4().hex}"
        self.spark, self.written = spark, 0

    def cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and continue from the written table."""
        self.written += 1
        path = f"{self.folder}/table-{self.written}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def node_min(edges: DataFrame) -> DataFrame:
    """Per node with smaller neighbours: the smallest of them (node, m)."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))


def large_star(edges: DataFrame, mins: DataFrame) -> DataFrame:
    """Each edge (hi, lo) becomes (hi, m(lo)), m(x) the smallest of x and its neighbours."""
    joined = edges.join(mins, edges["lo"] == mins["node"], "left")
    return joined.select("hi", F.coalesce("m", "lo").alias("lo"))


def small_star(edges: DataFrame, mins: DataFrame) -> DataFrame:
    """Each node hi links itself and all its smaller neighbours to m(hi)."""
    joined = edges.join(mins, edges["hi"] == mins["node"], "inner")
    moved = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    owner = mins.select(F.col("node").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(owner).where(F.col("hi") != F.col("lo")).distinct()


def _finished_centres(edges: DataFrame, tables: _Tables) -> DataFrame:
    """Centres of the components that are stars already (lo).

    A component is a finished star when its smallest node has no smaller
    neighbour and every other node's only edge leads to it. One aggregate
    counts each node's smaller neighbours (``up``) and says whether it is
    anyone's smaller neighbour (``down``).
    """
    roles = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    stats = tables.cut(roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
    busy = tables.cut(stats.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).select(
        F.col("node").alias("hi")))
    unfinished = edges.join(busy, "hi", "left_semi").select("lo").distinct()
    centres = stats.where(F.col("up") == 0).select(F.col("node").alias("lo"))
    return tables.cut(centres.join(unfinished, "lo", "left_anti"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", label: str = "person_key",
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, ``label``) for every node of ``edges``, labelled by the smallest node.

    Nodes may have any orderable type. After each round the components that
    have become finished stars are set aside, so later rounds only process
    the edges still changing. Nodes with only a self-loop map to themselves;
    edges with a null end are ignored; an empty edge table gives no rows. The
    result is read from a written table, so joins with it split hot labels too.
    """
    tables = _Tables(edges.sparkSession)
    given = tables.cut(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()))
    nodes = tables.cut(given.select(F.col("src").alias("id")).unionByName(given.select(F.col("dst").alias("id"))).distinct().orderBy(
        "id").withColumn("number", F.monotonically_increasing_id()))
    # Self-loops only say that a node is there.
    numbered = given.where(F.col("src") != F.col("dst"))
    for end in ("src", "dst"):
        numbered = tables.cut(numbered.join(nodes.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("number", f"{end}_number"))
    pairs = numbered.select(F.greatest("src_number", "dst_number").alias("hi"), F.least("src_number", "dst_number").alias("lo"))
    current = tables.cut(pairs.distinct())
    finished = current.limit(0)
    for _ in range(max_rounds):
        if current.isEmpty():
            break
        larger = tables.cut(large_star(current, tables.cut(node_min(current))))
        moved = tables.cut(small_star(larger, tables.cut(node_min(larger))))
        done = _finished_centres(moved, tables)
        finished = finished.unionByName(moved.join(done, "lo", "left_semi").select("hi", "lo"))
        current = tables.cut(moved.join(done, "lo", "left_anti").select("hi", "lo"))
    else:
        raise ComponentsDidNotConverge(f"no convergence after {max_rounds} rounds")
    smallest = finished.select("lo").distinct().join(nodes.select(F.col("number").alias("lo"), F.col("id").alias(label)), "lo")
    labels = tables.cut(finished.join(tables.cut(smallest), "lo").select(F.col("hi").alias("number"), label))
    return tables.cut(nodes.join(labels, "number", "left").select("id", F.coalesce(label, "id").alias(label)))
