"""Near-duplicate texts by SimHash fingerprints within a few differing bits.

Each text gets a 64-bit fingerprint: a bit is set when more than half of its
word shingles have that bit set in their hash.  Fingerprints at most ``bits``
apart are found by meeting in the middle: each distinct fingerprint stands for
every value within half that distance, and two fingerprints are neighbours
exactly when they share such a value.  Sending all those values through a
shuffle would cost thousands of rows per fingerprint, so the shuffle goes by
the leading bits of the value: one row covers every variant of a fingerprint
with the same leading bits, and the receiving task writes out the rest.

Members of one shared value are linked to its first member only, so a large
group of near copies yields links in proportion to its size.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.llm.texts import clear_name, gather, text_slices
from tripline.operators.graph import connected_components
from tripline.operators.storage import stored

#: Variants a task writes out and sorts at once.
VARIANTS_AT_ONCE = 1 << 21
#: Stands for a missing id, so that such rows come after all others.
LAST_ID = (1 << 63) - 1


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of one UTF-8 text; 0 for a text without words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    spans = zip(starts, ends[shingle - 1 :] or ends[-1:])
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashed), 1 << 16):
        bits = np.unpackbits(hashed[part : part + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashed)).tobytes(), "big")


def fingerprints(docs: DataFrame, column: str, text: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with the fingerprint in ``column``, as a signed 64-bit number. A null text counts as empty."""
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.LongType())])

    def add(batches):
        for batch in text_slices(batches, text):
            values = [fingerprint((t or "").encode(), shingle) for t in batch.column(text).to_pylist()]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signed)], [*batch.schema.names, column])

    return docs.mapInArrow(add, schema)


def _masks(width: int, flips: int) -> np.ndarray:
    """All numbers of ``width`` bits with exactly ``flips`` bits set."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(width), flips)], np.uint64)


def shares(values: np.ndarray, prefix: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the variants of each value lead: (index of the value, leading bits, flips left for the other bits)."""
    index, lead, left = [], [], []
    own = values >> np.uint64(64 - prefix) if prefix else np.zeros(len(values), np.uint64)
    for flips in range(min(radius, prefix) + 1):
        masks = _masks(prefix, flips)
        lead.append((own[:, None] ^ masks[None, :]).ravel())
        index.append(np.repeat(np.arange(len(values)), len(masks)))
        left.append(np.full(len(values) * len(masks), radius - flips, np.int8))
    return np.concatenate(index), np.concatenate(lead), np.concatenate(left)


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable number of each of ``size`` numbers under the links ``a``-``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def shared_variants(values: np.ndarray, left: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as indexes into ``values``) between values that share a variant in their last ``width`` bits.

    ``left`` says how many of those bits each value may flip.  More variants
    than fit at once are dealt with by the next bit: each half takes the values
    that have it, and those that can spend a flip to get there.
    """
    count = sum(np.count_nonzero(left >= f) * math.comb(width, f) for f in range(int(left.max(initial=0)) + 1))
    if count > VARIANTS_AT_ONCE and width > 1:
        bit = (values >> np.uint64(width - 1)) & np.uint64(1)
        found = []
        for side in (0, 1):
            spent = left - (bit != side)
            inside = np.flatnonzero(spent >= 0)
            if len(inside) > 1:
                a, b = shared_variants(values[inside], spent[inside], width - 1)
                found.append((inside[a], inside[b]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
    low = values & np.uint64((1 << width) - 1)
    variants, owners = [], []
    for flips in range(int(left.max(initial=0)) + 1):
        inside = np.flatnonzero(left >= flips)
        masks = _masks(width, flips)
        variants.append((low[inside, None] ^ masks[None, :]).ravel())
        owners.append(np.repeat(inside, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], variant[1:] != variant[:-1])))
    sizes = np.diff(np.append(first, len(variant)))
    several = sizes > 1
    first, sizes = first[several], sizes[several]
    head, member = np.repeat(owner[first], sizes), gather(owner, first, sizes)
    packed = np.unique((head * len(values) + member)[head != member])
    return packed // len(values), packed % len(values)


def near_links(values: DataFrame, bits: int = 4) -> DataFrame:
    """``(src, dst)`` node ids linking fingerprints at most ``bits`` apart; same components as all such pairs.

    ``values`` holds one row per distinct ``fingerprint`` with its ``node``.
    ``bits`` is even: values that share a variant within half of it are then
    never further apart than ``bits``, so one link per member joins them all.
    """
    if bits % 2:
        raise ValueError("bits must be even")
    radius = bits // 2
    variants = values.count() * sum(math.comb(64, f) for f in range(radius + 1))
    prefix = max(4, min(20, math.ceil(math.log2(max(1, variants / VARIANTS_AT_ONCE)))))

    def deal(batches):
        for batch in batches:
            node = batch.column("node").to_numpy(zero_copy_only=False)
            value = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for at in range(0, len(value), 10_000):
                own = value[at : at + 10_000]
                index, lead, left = shares(own.view(np.uint64), prefix, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lead.astype(np.int32)), pa.array(left), pa.array(own[index]), pa.array(node[at : at + 10_000][index])],
                    ["lead", "flips", "fingerprint", "node"],
                )

    def meet(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        order = np.argsort(node, kind="stable")
        node, value = node[order], table.column("fingerprint").to_numpy()[order].view(np.uint64)
        a, b = shared_variants(value, table.column("flips").to_numpy()[order].astype(np.int64), 64 - prefix)
        near = np.bitwise_count(value[a] ^ value[b]) <= bits
        root = roots(len(node), a[near], b[near])
        linked = np.flatnonzero(root != np.arange(len(node)))
        return pa.table({"src": node[linked], "dst": node[root[linked]]})

    dealt = values.mapInArrow(deal, "lead int, flips tinyint, fingerprint bigint, node bigint")
    return dealt.groupBy("lead").applyInArrow(meet, "src bigint, dst bigint")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, bits: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``bits`` apart.  Null and empty texts have fingerprint 0 and are linked
    like any other; repeated rows stay; a row with a null id takes the
    component of its fingerprint, null when no row there has an id.  Extra
    columns are ignored, an empty table gives an empty result.
    """
    plain = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    marked = stored(fingerprints(plain, "fingerprint", "text", shingle).select("doc_id", "fingerprint"), "simhash")
    values = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-values")
    components = connected_components(stored(near_links(values.where("node is not null"), bits), "simhash-links"))
    grouped = values.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(grouped, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays.

    A document is an id with its text, so different texts under one id are
    judged apart, and rows that repeat the kept document, id included, stay.
    Rows without an id come after all others; of equal ones a single row stays.
    """
    doc, version = clear_name("doc", docs.columns), clear_name("version", docs.columns)
    held = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumns({doc: F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID)), version: F.xxhash64(held)})
    plain = keyed.select(F.col(doc).alias("doc"), F.col(version).alias("version"), F.col(text).alias("text"))
    marked = stored(fingerprints(plain, "fingerprint", "text", shingle).select("doc", "version", "fingerprint"), "simhash")
    # Fingerprints themselves are linked: an id may stand for several of them.
    values = marked.groupBy("fingerprint").agg(F.min(F.struct("doc", "version")).alias("first")).withColumn("node", F.col("fingerprint"))
    values = stored(values, "simhash-values")
    components = connected_components(stored(near_links(values, bits), "simhash-links"))
    kept = (
        values.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(F.min("first").alias("first"))
        .select("first.doc", "first.version")
    )
    copies = stored(marked.join(kept, ["doc", "version"], "left_anti").distinct(), "simhash-copies")
    copies = copies.select(F.col("doc").alias(f"{doc}_of"), F.col("version").alias(f"{version}_of"))

    def left(rows: DataFrame) -> DataFrame:
        return rows.join(copies, (rows[doc] == copies[f"{doc}_of"]) & (rows[version] == copies[f"{version}_of"]), "left_anti")

    unnamed = left(keyed.where(F.col(id_column).isNull())).dropDuplicates([version])
    return left(keyed.where(F.col(id_column).isNotNull())).unionByName(unnamed).drop(doc, version)
