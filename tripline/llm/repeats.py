"""Removing passages that already stand earlier in the corpus.

A byte goes if some string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same document.

Sorting every suffix of a corpus would move many times its size, so suffixes
are taken in stretches.  In every window of ``length`` bytes the short sequence
with the lowest hash is its anchor; equal windows have the same anchor, and
neighbouring windows mostly share one.  All windows with one anchor form a
stretch, a few per hundred bytes.  Stretches meet by anchor: of those with
equal bytes, told by a 64-bit hash, all but the first are repeats, and those
without company are done.
What remains, where passages begin, end or differ a little, is settled by
sorting the suffixes that start there.  Around a passage that many documents
share, each has stretches of its own under the same anchors, too many for one
task; their windows are dealt out one by one, by their own bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.suffixes import sort_suffixes
from tripline.llm.texts import text_slices, utf8
from tripline.operators.storage import stored

GRAM = 32
LAST_ID = np.iinfo(np.int64).max
#: Bytes in which anchors are looked for at once; positions in them must fit in 24 bits.
REACH = 1 << 18
#: Bytes of texts whose stretches are packed together: the more, the better they compress.
PACKED_BYTES = 8 << 20
#: Bytes of stretches that meet in one task.
GROUP_BYTES = 16 << 20
#: Bytes of open stretches with one anchor that are still sorted together.
BUSY_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, put together from halves."""
    hashed, span = (data.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    while span < GRAM:
        hashed = hashed[:-span] * _MIX + hashed[span:]
        hashed ^= hashed >> np.uint64(29)
        span *= 2
    return hashed * _MIX


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that share an anchor: (first window, number of windows, hash of the anchor)."""
    found = []
    whole = np.concatenate(([False], np.diff(offsets) >= length))
    for at in range(0, max(len(data) - length + 1, 0), REACH):
        part = data[at : at + REACH + length - 1]
        hashed = _gram_hashes(part)
        lowest = (hashed & ~np.uint64(0xFFFFFF)) | np.arange(len(hashed), dtype=np.uint64)
        span, wide = 1, length - GRAM + 1
        while 2 * span <= wide:
            lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
        if wide > span:
            lowest = np.minimum(lowest[: span - wide], lowest[wide - span :])
        anchor = (lowest & np.uint64(0xFFFFFF)).astype(np.int64)
        # Windows that reach into the next text don't count.
        change = np.zeros(len(anchor) + 1, np.int64)
        begins, ends = offsets[:-1][whole[1:]] - at, offsets[1:][whole[1:]] - at - length + 1
        inside = (ends > 0) & (begins < len(anchor))
        np.add.at(change, np.maximum(begins[inside], 0), 1)
        np.add.at(change, np.minimum(ends[inside], len(anchor)), -1)
        valid = np.flatnonzero(np.cumsum(change)[:-1] > 0)
        if not len(valid):
            continue
        own = anchor[valid]
        text = np.searchsorted(offsets, valid + at, "right")
        opens = np.concatenate(([True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])))
        first = np.flatnonzero(opens)
        found.append((valid[first] + at, np.diff(np.append(first, len(valid))), hashed[own[first]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate([part[i] for part in found]) for i in range(3))


#: Parts of a stretch, kept as one array each.
PARTS = {"anchor": np.uint64, "bytes_hash": np.uint64, "doc": np.int64, "version": np.int64, "start": np.int64, "windows": np.uint8}
_SETTLED = "doc bigint, version bigint, start bigint, windows int, anchor bigint, open boolean, busy boolean"


def _earliest(parts: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """``parts`` sorted by content and then by place in the corpus, and which of them have no equal before them."""
    order = np.lexsort((parts["version"], parts["start"], parts["doc"], parts["bytes_hash"], parts["anchor"]))
    parts = {name: values[order] for name, values in parts.items()}
    same = (parts["anchor"][1:] == parts["anchor"][:-1]) & (parts["bytes_hash"][1:] == parts["bytes_hash"][:-1])
    head = np.flatnonzero(np.concatenate(([True], ~same)))[: len(order)]
    head = np.repeat(head, np.diff(np.append(head, len(order))))
    # Rows that repeat a document stand at its very place and are no copies of it.
    return parts, (parts["doc"] == parts["doc"][head]) & (parts["start"] == parts["start"][head])


def _settled(parts: dict[str, np.ndarray], is_open: np.ndarray, is_busy: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "doc": parts["doc"], "version": parts["version"], "start": parts["start"], "windows": parts["windows"].astype(np.int32),
            "anchor": parts["anchor"].view(np.int64), "open": is_open, "busy": is_busy,
        }
    )


def _deal_stretches(texts: DataFrame, length: int, groups: int) -> DataFrame:
    """Packed stretches per group of anchors. Repeats found within one batch go to groups below 0, already settled."""

    def deal(batches):
        for batch in text_slices(batches, max_bytes=PACKED_BYTES):
            data, offsets = utf8(batch.column("text"))
            start, windows, anchor = stretches(data, offsets, length)
            held, stops = data.tobytes(), (start + windows + length - 1).tolist()
            row = np.searchsorted(offsets, start, "right") - 1
            parts = {
                "anchor": anchor,
                "bytes_hash": np.fromiter((xxhash.xxh3_64_intdigest(held[a:b]) for a, b in zip(start.tolist(), stops)), np.uint64, len(start)),
                "doc": batch.column("doc").to_numpy()[row], "version": batch.column("version").to_numpy()[row],
                "start": start - offsets[row], "windows": windows.astype(np.uint8),
            }
            parts, first = _earliest(parts)
            group = np.where(first, (parts["anchor"] >> np.uint64(20)).astype(np.int64) % groups, -1 - parts["doc"] % groups)
            # In the order of the texts, ids and positions compress to little.
            order = np.lexsort((parts["start"], parts["doc"], group))
            group = group[order]
            cuts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))[: len(group)]
            spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(group)]))
            columns = {"anchor_group": pa.array(group[cuts], pa.int32())}
            for name in PARTS:
                values = parts[name][order]
                columns[name] = pa.array([values[a:b].tobytes() for a, b in spans], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(deal, "anchor_group int, " + ", ".join(f"{name} binary" for name in PARTS))


def _meet(table: pa.Table, length: int, busy_bytes: int) -> pa.Table:
    parts = {name: np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in PARTS.items()}
    if table.column("anchor_group")[0].as_py() < 0:
        none = np.zeros(len(parts["doc"]), bool)
        return _settled(parts, none, none)
    parts, first = _earliest(parts)
    # A first stretch needs a closer look if another one with its anchor differs from it.
    anchor, content = parts["anchor"], parts["bytes_hash"]
    begin = np.searchsorted(anchor, anchor, "left")
    end = np.searchsorted(anchor, anchor, "right") - 1
    mixed = content[begin] != content[end]
    open_bytes = np.concatenate(([0], np.cumsum(np.where(first & mixed, parts["windows"].astype(np.int64) + length - 1, 0))))
    busy = open_bytes[end + 1] - open_bytes[begin] > busy_bytes
    wanted = ~first | mixed
    return _settled({name: values[wanted] for name, values in parts.items()}, first[wanted], busy[wanted])


def _compared(stretches: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``stretches``: (row of its stretch, position in it, whether no equal window stands before it).

    The suffixes that start in the stretches are sorted for this.
    """
    content = stretches.column("content").to_pylist()
    sizes = np.array([len(c) for c in content], np.int64)
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (np.cumsum(sizes) - sizes)[owner] + within
    order, same = sort_suffixes(np.frombuffer(b"".join(content), np.uint8), starts, length)
    doc, place = stretches.column("doc").to_numpy()[owner], stretches.column("start").to_numpy()[owner] + within
    by = np.lexsort((place[order], doc[order], same))
    order, same = order[by], same[by]
    head = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
    head = order[np.repeat(head, np.diff(np.append(head, len(same))))]
    first = np.zeros(len(owner), bool)
    first[order] = (doc[order] == doc[head]) & (place[order] == place[head])
    return owner, within, first


def _runs(stretches: pa.Table, owner: np.ndarray, within: np.ndarray) -> dict[str, np.ndarray]:
    """Neighbouring windows of a stretch put together: ``doc, version, start, windows``."""
    opens = np.concatenate(([True], (np.diff(within) != 1) | (np.diff(owner) != 0)))[: len(owner)]
    first = np.flatnonzero(opens)
    run = owner[first]
    return {
        "doc": stretches.column("doc").to_numpy()[run], "version": stretches.column("version").to_numpy()[run],
        "start": stretches.column("start").to_numpy()[run] + within[first],
        "windows": np.diff(np.append(first, len(owner))).astype(np.int32),
    }


#: ``meet`` is equal for stretches to be compared. Known repeats have no content.
_OPENED = pa.schema(
    [("doc", pa.int64()), ("version", pa.int64()), ("start", pa.int64()), ("windows", pa.int32()), ("meet", pa.int64()), ("content", pa.binary())]
)


def _single_windows(stretches: pa.Table, length: int) -> list[pa.Table]:
    """The windows of ``stretches`` one by one, to meet by their bytes; those with an equal before them here are known repeats."""
    owner, within, first = _compared(stretches, length)
    known = _runs(stretches, owner[~first], within[~first])
    known |= {"meet": known["doc"], "content": pa.nulls(len(known["doc"]), pa.binary())}
    owner, within = owner[first], within[first]
    held = stretches.column("content").to_pylist()
    content = [held[i][a : a + length] for i, a in zip(owner.tolist(), within.tolist())]
    single = {
        "doc": stretches.column("doc").to_numpy()[owner], "version": stretches.column("version").to_numpy()[owner],
        "start": stretches.column("start").to_numpy()[owner] + within, "windows": np.ones(len(owner), np.int32),
        "meet": np.fromiter(map(xxhash.xxh3_64_intdigest, content), np.uint64, len(content)).view(np.int64), "content": content,
    }
    return [pa.table(rows, _OPENED) for rows in (known, single)]


def _open_texts(texts: DataFrame, settled: DataFrame, length: int) -> DataFrame:
    """The bytes of every open stretch, or of its single windows if its anchor is busy."""
    asked = (
        settled.where("open")
        .groupBy("doc", "version")
        .agg(F.collect_list(F.struct("start", "windows", "anchor", "busy")).alias("asked"))  # as many as one text has
    )

    def cut(batches):
        for batch in text_slices(batches, max_bytes=PACKED_BYTES):  # equal windows of many texts then travel once
            data, offsets = utf8(batch.column("text"))
            asked = batch.column("asked")
            row = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
            start, windows, anchor, busy = asked.flatten().flatten()
            held, begin = data.tobytes(), (offsets[row] + start.to_numpy()).tolist()
            content = [held[a : a + n] for a, n in zip(begin, (windows.to_numpy() + length - 1).tolist())]
            take = pa.array(row)
            opened = pa.table(
                [batch.column("doc").take(take), batch.column("version").take(take), start, windows, anchor, pa.array(content, pa.binary())],
                schema=_OPENED,
            )
            yield from opened.filter(pc.invert(busy)).to_batches()
            if pc.any(busy).as_py():
                for table in _single_windows(opened.filter(busy), length):
                    yield from table.to_batches()

    joined = texts.join(asked.hint("shuffle_hash"), ["doc", "version"]).select("doc", "version", "text", "asked")
    return joined.mapInArrow(cut, "doc bigint, version bigint, start bigint, windows int, meet bigint, content binary")


def _sort_open(table: pa.Table, length: int) -> pa.Table:
    """Repeated windows among stretches, and those known before."""
    is_known = pc.is_null(table.column("content"))
    stretches = table.filter(pc.invert(is_known))
    owner, within, first = _compared(stretches, length)
    known = table.filter(is_known).select(["doc", "version", "start", "windows"])
    return pa.concat_tables([known, pa.table(_runs(stretches, owner[~first], within[~first]), known.schema)])


def repeated_windows(texts: DataFrame, length: int = 100) -> DataFrame:
    """``doc, version, start, windows``: runs of windows of ``length`` bytes that stand earlier in ``texts`` (``doc, version, text``)."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))  # stretches take about as many bytes as their texts
    busy_bytes = BUSY_BYTES

    def meet(table: pa.Table) -> pa.Table:
        return _meet(table, length, busy_bytes)

    settled = stored(_deal_stretches(texts, length, groups).groupBy("anchor_group").applyInArrow(meet, _SETTLED), "stretches")
    size = F.when(F.col("busy"), F.col("windows") * length).otherwise(F.col("windows") + length)
    left = settled.where("open").agg(F.sum(size)).first()[0] or 0
    parts = max(1, -(-left // (GROUP_BYTES // 8)))
    part = F.pmod(F.xxhash64("meet"), F.lit(parts)).cast("int")
    opened = _open_texts(texts, settled, length).withColumn("part", part)
    sorted_out = opened.groupBy("part").applyInArrow(
        lambda table: _sort_open(table, length), "doc bigint, version bigint, start bigint, windows int"
    )
    return settled.where("not open").select("doc", "version", "start", "windows").unionByName(sorted_out)


def remove_repeats(
    docs: DataFrame, length: int = 100, text: str = "text", id_column: str = "doc_id", as_text: bool = False
) -> DataFrame:
    """``docs`` with ``kept`` (bytes left of the text) and ``removed`` (spans taken out, as byte offsets).

    A null text is empty, and texts under ``length`` bytes stay whole.  Rows
    that repeat a document, id included, are that document and keep what it
    keeps.  Rows without an id come after all others.  Columns named ``kept``
    or ``removed`` are replaced.  With ``as_text``, ``kept`` is a string, and
    part of a character left at a cut goes too.
    """
    if length < 2 * GRAM or length > GRAM + 254:
        raise ValueError(f"length must be {2 * GRAM} to {GRAM + 254} bytes")
    rest = docs.drop("kept", "removed")
    held = F.coalesce(F.col(text), F.lit(""))
    keys = {"doc": F.coalesce(F.col(id_column).cast("bigint"), F.lit(int(LAST_ID))), "version": F.xxhash64(held)}
    texts = rest.select(*[value.alias(name) for name, value in keys.items()], held.alias("text"))
    found = repeated_windows(texts, length)
    spans = found.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "windows")).alias("_found"))
    names = {"doc": "_doc", "version": "_version"}
    joined = rest.withColumns({names[name]: value for name, value in keys.items()}).join(
        spans.withColumnsRenamed(names).hint("shuffle_hash"), list(names.values()), "left"
    )
    columns = rest.columns
    ordered = joined.select(*columns, "_found")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)

    def take_out(batches):
        for batch in text_slices(batches, text):
            data, offsets = utf8(batch.column(text))
            asked = batch.column("_found")
            row = np.repeat(np.arange(len(asked)), asked.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, windows = (part.to_numpy() for part in asked.flatten().flatten())
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, offsets[row] + start, 1)
            np.add.at(change, offsets[row] + start + windows + length - 1, -1)
            gone = np.cumsum(change, dtype=np.int32)[:-1] > 0
            kept, removed = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                kept.append(data[a:b][~gone[a:b]].tobytes())
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False])))).tolist()
                removed.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            left = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            added = [left, pa.array(removed, span)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *added], [*columns, "kept", "removed"])

    kind = "string" if as_text else "binary"
    return ordered.mapInArrow(take_out, f"{fields}, kept {kind}, removed array<struct<start:bigint,end:bigint>>")
