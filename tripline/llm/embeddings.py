"""Near-duplicate vectors by cosine, over one small-world graph per shard of the table.

Equal vectors are folded into one before anything else.  Shards hold a bounded
number of vectors; each builds its graph once, and every vector is then looked
up in every shard: a task reads a graph and lets vectors stream past it.  Found
neighbours are verified in double precision.  Only the number of links per
vector is kept, and a spanning set of the links rather than all of them, so a
dense group of near copies costs memory and rows in proportion to its size.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.hnsw import SmallWorld
from tripline.llm.simhash import roots
from tripline.operators.graph import connected_components
from tripline.operators.storage import stored

#: Cosines this close to the limit are decided in double precision.
MARGIN = 1e-4
#: Links that a task holds before it reduces them to a spanning set.
MOST_LINKS = 1 << 20
#: Bytes of vectors in a shard, and how many tasks share the search of one.
SHARD_BYTES, SEARCHERS = 32 << 20, 4
EMPTY = np.zeros(0, np.int64)


def _rows(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest part first, so that squares neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Shard:
    """The vectors of one shard with their graph, as ``nodes`` (ids) and ``weights`` (equal vectors behind each)."""

    def __init__(self, nodes: np.ndarray, weights: np.ndarray, exact: np.ndarray, links: tuple | None = None):
        self.nodes, self.weights, self.exact = nodes, weights, exact
        self.graph = SmallWorld(exact.astype(np.float32), *(links or ()))

    def pack(self) -> bytes:
        return pickle.dumps((self.nodes, self.weights, self.exact, (self.graph.layers, self.graph.entry, self.graph.beam)))

    def look_up(self, own: np.ndarray, own_nodes: np.ndarray, least: float) -> pa.Table:
        """Links of some vectors into this shard: ``src, dst`` spanning them, and in ``links`` their number per ``src``."""
        count = np.zeros(len(own), np.int64)
        ids, index = np.unique(np.concatenate([own_nodes, self.nodes]), return_inverse=True)
        mine, theirs = index[: len(own)], index[len(own) :]
        left, right, held = [], [], 0

        def spanning() -> tuple[np.ndarray, np.ndarray]:
            root = roots(len(ids), np.concatenate([EMPTY, *left]), np.concatenate([EMPTY, *right]))
            touched = np.flatnonzero(root != np.arange(len(ids)))
            return touched, root[touched]

        for row, found, cosine in self.graph.within(own.astype(np.float32), least - MARGIN):
            unsure = np.flatnonzero(cosine < least + MARGIN)
            linked = np.ones(len(row), bool)
            linked[unsure] = np.einsum("nd,nd->n", own[row[unsure]], self.exact[found[unsure]]) >= least
            linked &= own_nodes[row] != self.nodes[found]
            row, found = row[linked], found[linked]
            count += np.bincount(row, self.weights[found], len(own)).astype(np.int64)
            left.append(mine[row])
            right.append(theirs[found])
            held += len(row)
            if held > MOST_LINKS:
                (member, root), held = spanning(), 0
                left, right = [member], [root]
        member, root = spanning()
        return pa.table(
            {
                "src": np.concatenate([own_nodes, ids[member]]), "dst": np.concatenate([own_nodes, ids[root]]),
                "links": np.concatenate([count, np.zeros(len(member), np.int64)]),
            }
        )


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, shard_rows: int = 32_768) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors that are null, empty, zero or hold a null or non-finite part link
    with nothing, and vectors of different lengths never link.  Repeated rows
    link like other equal vectors.  Rows without an id are counted as links of
    others; their component is that of their equals, null if none has an id.
    """
    part = F.col("embedding")
    finite = ~F.exists(part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(part, lambda x: x != 0)
    plain = vectors.select("vec_id", part.cast("array<double>").alias("embedding"))
    marked = plain.withColumn("key", F.when(finite, F.struct(F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b"))))
    distinct = stored(
        marked.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"), F.first("embedding").alias("vector"))
        .withColumn("width", F.size("vector")),
        "distinct-vectors",
    )
    usable = distinct.where("node is not null").select("node", "weight", "vector", "width")
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("width") * 8).alias("bytes")).first()
    shards = max(1, -(-size["rows"] // shard_rows), -(-(size["bytes"] or 0) // SHARD_BYTES))
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        shard = Shard(table.column("node").to_numpy(), table.column("weight").to_numpy(), _unit(_rows(table)))
        return pa.table({"width": table["width"][:1], "shard": table["shard"][:1], "graph": pa.array([shard.pack()], pa.binary())})

    graphs = stored(dealt.groupBy("width", "shard").applyInArrow(build, "width int, shard int, graph binary"), "vector-graphs")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    readers = graphs.withColumn("searcher", each(SEARCHERS))
    searcher = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SEARCHERS)).cast("int")
    queries = usable.select("node", "vector", "width", searcher.alias("searcher")).withColumn("shard", each(shards))

    def search(batches):
        shard = None
        for batch in batches:
            # A graph stands before the vectors that are looked up in it.
            is_graph = np.flatnonzero(batch.column("graph").is_valid().to_numpy(zero_copy_only=False)).tolist()
            for at, end in zip([-1, *is_graph], [*is_graph, batch.num_rows]):
                if at >= 0:
                    shard = Shard(*pickle.loads(batch.column("graph")[at].as_py()))
                if own := end - at - 1:
                    asked = pa.Table.from_batches([batch.slice(at + 1, own)])
                    found = shard.look_up(_unit(_rows(asked)), asked.column("node").to_numpy(), least) if shard else None
                    yield from found.to_batches() if found else ()

    keys = ["width", "shard", "searcher"]
    met = readers.unionByName(queries, allowMissingColumns=True).repartition(shards * SEARCHERS, *keys)
    found = stored(
        met.sortWithinPartitions(*keys, F.col("graph").isNull()).select("node", "vector", "graph").mapInArrow(search, "src bigint, dst bigint, links bigint"),
        "vector-links",
    )
    counts = found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("src", "dst"))
    classes = (
        distinct.select("key", "node", "weight")
        .join(counts, "node", "left")
        .join(components, "node", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.col("component").alias("component_id"))
    )
    return marked.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("key").isNull() | F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))).alias("kept"),
    )
