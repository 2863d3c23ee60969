"""Sharding by sampled splitters: key ranges of near-equal size, cut from a size-weighted sample.

Documents are ordered by a hash of their text and then of their id, which puts
equal texts side by side.  A sample in which a document appears in proportion
to its size gives quantiles that split the corpus into many small ranges.  A
range that turns out to hold too many rows, such as one with masses of empty
texts, is subdivided by a sample of its own.  The exact sizes of the ranges are
then added up, and the ranges laid out over the shards.  Equal
texts share a shard unless together they are larger than a small part of one;
such a group is divided by document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.storage import stored

#: Key ranges per shard. More ranges make smaller sorting tasks.
RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 16
#: Rows of a range, each sorted by one task; a fuller one is subdivided.
RANGE_ROWS = 1_000_000


def sample_splitters(keyed: DataFrame, ranges: int, total: int) -> pd.DataFrame:
    """Lower bounds ``(text_key, doc_key)`` of all ranges but the first, from a bounded size-weighted sample.

    A bound falls inside a group of equal texts only where the group fills a
    range by itself.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    # A draw that depends on the row alone gives the same sample when a task runs again.
    draw = F.pmod(F.xxhash64("text_key", "doc_key", F.lit(7)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = keyed.where(draw < F.col("size") * F.lit(wanted / max(total, 1))).select("text_key", "doc_key").toPandas()
    sample = sample.sort_values(["text_key", "doc_key"], ignore_index=True)
    bounds = sample.iloc[[len(sample) * r // ranges for r in range(1, ranges)]].copy() if len(sample) else sample
    large = bounds["text_key"].map(sample["text_key"].value_counts()) >= SAMPLES_PER_RANGE
    bounds["doc_key"] = np.where(large, bounds["doc_key"], np.iinfo(np.int64).min)
    return bounds.drop_duplicates(ignore_index=True)


def _divide(keyed: DataFrame, bounds: pd.DataFrame) -> DataFrame:
    """``keyed`` with the ``key_range`` that each row falls into."""
    text_bounds, doc_bounds = bounds["text_key"].to_numpy(np.int64), bounds["doc_key"].to_numpy(np.int64)

    @F.pandas_udf("int")
    def range_of(text_key: pd.Series, doc_key: pd.Series) -> pd.Series:
        key, doc = text_key.to_numpy(), doc_key.to_numpy()
        found = np.searchsorted(text_bounds, key, "left")
        last = np.searchsorted(text_bounds, key, "right")
        for row in np.flatnonzero(last > found):  # texts that a bound falls into
            found[row] += np.searchsorted(doc_bounds[found[row] : last[row]], doc[row], "right")
        return pd.Series(found.astype(np.int32))

    return stored(keyed.withColumn("key_range", range_of("text_key", "doc_key")), "shard-ranges")


def _range_sizes(ranged: DataFrame) -> DataFrame:
    return ranged.groupBy("key_range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def balanced_ranges(keyed: DataFrame, ranges: int, total: int, range_rows: int) -> tuple[DataFrame, pd.DataFrame]:
    """``keyed`` by ranges of near-equal size and of about ``range_rows`` rows at most, and the lower bounds of the ranges."""
    bounds = sample_splitters(keyed, ranges, total)
    while True:
        ranged = _divide(keyed, bounds)
        overfull = _range_sizes(ranged).where(F.col("rows") > range_rows)
        rows = overfull.agg(F.sum("rows")).first()[0]
        if not rows:
            return ranged, bounds
        inside = ranged.join(F.broadcast(overfull.select("key_range")), "key_range").withColumn("size", F.lit(1))  # one row per range
        finer = sample_splitters(inside, math.ceil(3 * rows / range_rows), rows)
        merged = pd.concat([bounds, finer]).drop_duplicates().sort_values(["text_key", "doc_key"], ignore_index=True)
        if len(merged) == len(bounds):  # as fine as the samples can tell
            return ranged, bounds
        bounds = merged


def shard_by_size(docs: DataFrame, shards: int = 24, text: str = "text", overhead: int = 8, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the UTF-8 bytes of the text plus ``overhead``; a null text has
    none.  ``slot`` numbers the rows of a shard from 0 without gaps.  Repeated
    rows each take a slot; rows without an id are placed like others.
    """
    held = F.coalesce(F.col(text), F.lit(""))
    keyed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(held) + F.lit(overhead)).cast("bigint").alias("size"),
            F.crc32(held.cast("binary")).alias("text_crc32"),
            F.xxhash64(held).alias("text_key"),
            # The row number, fixed by storing it, tells repeated rows and rows without an id apart.
            F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("doc_key"),
        ),
        "shard-keys",
    )
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranged, bounds = balanced_ranges(keyed, max(shards * RANGES_PER_SHARD, math.ceil(3 * rows / range_rows)), total, range_rows)
    before = Window.orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = F.broadcast(
        _range_sizes(ranged).select(
            "key_range",
            "bytes",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    # Groups of equal texts that a bound divides: each ends the first of its ranges.
    divided = bounds.loc[bounds["doc_key"] != np.iinfo(np.int64).min, ["text_key"]].drop_duplicates()
    divided = F.broadcast(docs.sparkSession.createDataFrame(divided.astype(object).values.tolist(), "text_key bigint"))  # fewer rows than ranges
    pieces = ranged.join(divided, "text_key").groupBy("text_key", "key_range").agg(F.sum("size").alias("piece")).join(offsets, "key_range")
    spans = F.broadcast(
        pieces.groupBy("text_key")
        .agg(
            F.min_by(F.col("bytes_before") + F.col("bytes") - F.col("piece"), "key_range").alias("span_begin"),
            F.sum("piece").alias("span_size"),
            F.count(F.lit(1)).alias("ranges"),
        )
        .where("ranges > 1")
        .drop("ranges")
    )
    ordered = Window.partitionBy("key_range").orderBy("text_key", "doc_key", "doc_id")
    group = Window.partitionBy("key_range", "text_key")
    largest_group = total / shards / RANGES_PER_SHARD
    end = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        ranged.withColumn("begin", end - F.col("size"))
        .withColumn("row", F.row_number().over(ordered) - 1)
        .withColumn("group_begin", F.min("begin").over(group))
        .withColumn("group_size", F.sum("size").over(group))
        .join(offsets, "key_range")
        .join(spans, "text_key", "left")
    )
    group_begin = F.coalesce("span_begin", F.col("bytes_before") + F.col("group_begin"))
    group_size = F.coalesce("span_size", "group_size")
    middle = F.when(group_size <= largest_group, group_begin + group_size / 2).otherwise(F.col("bytes_before") + F.col("begin") + F.col("size") / 2)
    shard = F.least(F.floor(middle * F.lit(shards / max(total, 1))), F.lit(shards - 1)).cast("int")
    placed = stored(
        placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("row")).alias("position")),
        "shard-places",
    )
    first = F.broadcast(placed.groupBy("shard").agg(F.min("position").alias("first")))  # one row per shard
    return placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))
