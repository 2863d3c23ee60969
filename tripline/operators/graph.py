"""The booking graph: connected rider communities and user centrality.

Both algorithms run as rounds of joins and grouped aggregates over edge and
node tables, never gathering a community or a neighbourhood in one place.
Each round's result is written to the shared run folder, which cuts the
lineage (so plans stay small) and lets a round survive a lost executor
without recomputing earlier rounds; a round's folder is removed once the next
one stands.

A node with a large share of the edges would put them all in one task of a
join on the node.  Such joins therefore also match on a salt taken from the
neighbour, against one copy of the node's value per salt.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which finish in O(log^2 n) rounds; each round only compares node ids along
edges.  PageRank is the power iteration, with the rank of nodes that have no
out-edges spread evenly over all nodes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripline.operators.bookings import unique_bookings
from tripline.operators.storage import drop_staging, passing_folder

#: Tasks that share the edges of one node.
SALTS = 8


def rider_pairs(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """(passenger, driver) per booking and trips row sharing the trip id; bookings of missing trips add nothing."""
    riders = bookings.select("fk_trip_id", "fk_passenger_id")
    drivers = trips.select(F.col("pk_trip_id").alias("fk_trip_id"), "fk_driver_id")
    return riders.join(drivers, "fk_trip_id", "inner").select(
        F.col("fk_passenger_id").alias("src"), F.col("fk_driver_id").alias("dst")
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _salted(edges: DataFrame) -> DataFrame:
    return edges.withColumn("salt", F.pmod(F.xxhash64("dst"), F.lit(SALTS)).cast("int"))


def _per_salt(values: DataFrame) -> DataFrame:
    """``values`` once for each salt, to be joined by merging.

    Spark's estimate of their size leaves out the copies, so it would collect
    many times its limit for broadcasts on the driver.
    """
    return values.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).hint("merge")


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_directions(edges)
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        _salted(both.where(F.col("dst") > F.col("src")))
        .join(_per_salt(least), ["src", "salt"])
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` lead from a node to smaller ones, as the large star leaves them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("m"))
    to_center = (
        _salted(edges).join(_per_salt(least), ["src", "salt"]).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    )
    self_to_center = least.select("src", F.col("m").alias("dst"))
    return to_center.unionByName(self_to_center).where(F.col("src") != F.col("dst")).distinct()


class _Rounds:
    """Writes each round's table with its measures, and removes the round before it."""

    def __init__(self, spark, job: str):
        self.spark, self.folder, self.paths = spark, passing_folder(spark, job), []

    def next(self, df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
        seen, path = Observation(), f"{self.folder}/round-{len(self.paths)}"
        df.observe(seen, *metrics).write.parquet(path)
        if self.paths:
            drop_staging(self.spark, self.paths[-1])
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path), seen.get


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node on ``edges``; component is the smallest id in it.

    A round's edge set is fingerprinted while it is written (edge count and two
    sums of 64-bit edge hashes); the rounds end when a fingerprint repeats.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    metrics = [
        F.count(F.lit(1)).alias("edges"),
        F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("forward"),
        F.sum(F.xxhash64("dst", "src").cast("decimal(38,0)")).alias("backward"),
    ]
    rounds = _Rounds(edges.sparkSession, "components")
    current, before = rounds.next(edges.where(F.col("src") != F.col("dst")).distinct(), *metrics)
    for _ in range(max_rounds):
        current, now = rounds.next(_small_star(_large_star(current)), *metrics)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("connected components did not converge")
    # Settled edges lead from each node straight to the smallest of its component.
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def rider_components(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    pairs = rider_pairs(trips, bookings.select("fk_trip_id", "fk_passenger_id").distinct()).distinct()
    return connected_components(pairs).select(F.col("node").alias("user_id"), F.col("component").alias("component_id"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_iterations: int = 1000) -> DataFrame:
    """``(node, rank)`` of the weighted directed graph ``(src, dst, weight)``; ranks sum to 1.

    The link table, the largest input, is partitioned by source and salt once
    and kept (memory, spilling to disk); every iteration moves only the current
    ranks to it.  Ranks are written each iteration, and the L1 change is
    observed during that write, one job per iteration.  Ranks that still change
    by ``tolerance`` or more after ``max_iterations`` raise an error.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = (
        _salted(edges)
        .join(_per_salt(out_weight), ["src", "salt"])
        .select("src", "salt", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
        .repartition(parts, "src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        ends = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
        is_sink = F.col("out_weight").isNull().alias("sink")
        nodes = ends.join(out_weight.withColumnRenamed("src", "node"), "node", "left").select("node", is_sink)
        nodes, seen = _Rounds(spark, "pagerank-nodes").next(nodes, F.count(F.lit(1)).alias("n"))
        n = seen["n"]
        if n == 0:
            return spark.createDataFrame([], "node bigint, rank double")
        rounds = _Rounds(spark, "pagerank")
        ranks = nodes.withColumn("rank", F.lit(1.0 / n))
        base = (1.0 - damping) / n
        for _ in range(max_iterations):
            # Rank held by nodes without out-links, spread evenly: one value, as a scalar subquery.
            dangling = ranks.where("sink").select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
            received = (
                links.join(_per_salt(ranks.select(F.col("node").alias("src"), "rank")), ["src", "salt"])
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
            )
            new_rank = F.lit(base) + F.lit(damping) * (F.coalesce("received", F.lit(0.0)) + dangling / F.lit(n))
            new = ranks.join(received, "node", "left").select(
                "node", "sink", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("_change")
            )
            ranks, seen = rounds.next(new, F.sum("_change").alias("delta"))
            ranks = ranks.drop("_change")
            if seen["delta"] < tolerance:
                return ranks.select("node", "rank")
        raise RuntimeError(f"ranks still changed by {seen['delta']} after {max_iterations} iterations")
    finally:
        links.unpersist()


def co_rider_pagerank(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Centrality of users in the booking graph, each booking pointing from passenger to driver."""
    edges = (
        rider_pairs(trips, unique_bookings(bookings))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return pagerank(edges).select(F.col("node").alias("user_id"), "rank")
