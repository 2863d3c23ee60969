"""Web captures in WARC archives, and their index in global order.

Archives are compressed text files in the WARC format, written and read through Spark's
own sources: every record ends with the two line breaks that the writer puts
between rows.  A payload seen before is stored as a revisit that names the
first capture.  Reading an archive gives one run of index entries, sorted by
URL key and time.  The runs are stored, cut into blocks by ranges of that order
and merged in each range with a loser tree, which yields every page's captures
in sequence and holds one block per run.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.texts import text_slices
from tripline.operators.storage import stored
from tripline.session import new_run_folder

RECORD_END = "\r\n\r\n"
#: Payload of an archive, about; each is read whole by one task.
ARCHIVE_BYTES = 16 << 20
#: Response headers that stand before each stored payload.
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Entries of a run that a merge holds at a time.
BLOCK_ROWS = 500
SAMPLES_PER_RANGE = 16
INDEX_FIELDS = (
    "url_key string, captured string, page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, archive string, position bigint"
)


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels from the last to the first, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = parts.hostname or ""
    except ValueError:  # such as a broken IPv6 address
        return (url or "").strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){parts.path or '/'}{query}"


def _record(page: dict) -> str:
    """One record without its end: header lines, a blank line and the payload."""
    revisit = page["first_id"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Date": page["captured"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "X-Payload-Length": page["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": 0 if revisit else len(HTTP_HEAD) + page["payload_bytes"],
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{page['first_id']}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n{'' if revisit else HTTP_HEAD + (page['html'] or '')}"


def write_archives(pages: DataFrame, path: str, captured: Column, least_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives under ``path``.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one
    with the smallest id is stored and the others revisit it; a row that
    repeats that id is stored too.  A null payload is empty.  ``captured`` is
    the capture time as text in ISO form.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.coalesce(captured, F.lit("")).alias("captured"), F.octet_length(html).cast("bigint").alias("payload_bytes"), F.sha1(html.cast("binary")).alias("sha1"))
    digests = stored(digested.select("page_id", "sha1", "payload_bytes"), "payload-digests")
    mean = digests.agg(F.avg("payload_bytes")).first()[0] or 0
    repeated = digests.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    revisits = (
        digests.select("page_id", "sha1").distinct()
        .join(repeated.where("n > 1"), "sha1")
        .where("page_id is null or page_id != first_id")
        .select(F.col("page_id").alias("own_id"), F.col("sha1").alias("own_sha1"), "first_id")
    )
    same = digested["page_id"].eqNullSafe(revisits["own_id"]) & (digested["sha1"] == revisits["own_sha1"])

    def records(batches):
        for batch in text_slices(batches, "html"):
            rows = batch.to_pylist()
            for row in rows:
                row["digest"] = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
            yield pa.RecordBatch.from_arrays([pa.array(map(_record, rows), pa.string())], ["record"])

    written = digested.join(revisits, same, "left").drop("own_id", "own_sha1")
    # The writer starts a new file after so many records; dealing the pages out anew would move them all again.
    options = {"lineSep": RECORD_END, "compression": "gzip", "maxRecordsPerFile": max(1, int(ARCHIVE_BYTES // max(mean, 1)))}
    written.mapInArrow(records, "record string").write.options(**options).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Header fields, stored payload and position of each record."""
    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        lines = content[at:head].decode().split("\r\n")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        end = head + 4 + int(fields["Content-Length"])
        yield fields, content[head + 4 : end].partition(b"\r\n\r\n")[2], at
        at = end + len(RECORD_END)


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _order(entry: dict) -> tuple:
    return entry["url_key"], entry["captured"], entry["page_id"] is not None, entry["page_id"] or 0, entry["archive"], entry["position"]


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``INDEX_FIELDS`` of every record, the entries of each archive sorted by URL key and time.

    Stored payloads are checked against the digest in their header.
    """

    def index(batches):
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                entries = []
                for fields, payload, at in parse_archive(gzip.decompress(content.as_py())):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    stands = fields["WARC-Type"] == "response"
                    if stands and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{archive} is damaged at byte {at}")
                    url = fields["WARC-Target-URI"]
                    entries.append(
                        {
                            "url_key": url_key(url), "captured": fields["WARC-Date"], "page_id": _page_id(fields["WARC-Record-ID"]), "url": url,
                            "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": digest, "record_type": fields["WARC-Type"],
                            "refers_to": _page_id(fields.get("WARC-Refers-To")), "archive": archive, "position": at,
                        }
                    )
                if entries:
                    yield pa.RecordBatch.from_pylist(sorted(entries, key=_order), _arrow(INDEX_FIELDS))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(index, INDEX_FIELDS)


def _arrow(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, fields.split(", "))])


def merge_runs(runs: list[list], key) -> Iterator:
    """The entries of sorted ``runs`` in one order, by a tree of losers.

    Each inner node keeps the run that lost there, so the next entry takes one
    comparison per level on the way from the winner's leaf to the root.
    """
    size = len(runs)
    if not size:
        return
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    # An exhausted run loses against all; equal keys go by run number.
    ranks = [(True, None, r) if head is None else (False, key(head), r) for r, head in enumerate(heads)]
    beats = lambda a, b: ranks[a][0] < ranks[b][0] or ranks[a][0] == ranks[b][0] and (ranks[a][0] or ranks[a][1:] <= ranks[b][1:])
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = head = next(sources[best], None)
        ranks[best] = (True, None, best) if head is None else (False, key(head), best)
        node = (best + size) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


ORDER_FIELDS = ["url_key", "captured", "page_id", "archive", "position"]


def _range_bounds(runs: DataFrame, ranges: int) -> list[tuple]:
    """Where all ranges but the first begin, from a sample whose size depends on the number of ranges alone."""
    # A draw that depends on the entry alone gives the same sample when a task runs again.
    draw = F.pmod(F.xxhash64("archive", "position"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = runs.where(draw < F.lit(ranges * SAMPLES_PER_RANGE / max(runs.count(), 1))).select(*ORDER_FIELDS).collect()
    keys = sorted(_order(row.asDict()) for row in sample)
    return [keys[len(keys) * r // ranges] for r in range(1, ranges)] if keys else []


def _cut_runs(batches: Iterator[pa.RecordBatch], bounds: list[tuple]) -> Iterator[tuple]:
    """Blocks of sorted runs as ``(range, opened, *ORDER_FIELDS of the first entry, more, entries)``.

    With ``more``, the last entry is a preview of the run's next block.  Each
    run begins in a range with a block that is not ``opened`` yet: a preview alone.
    """

    def block(start: int, stop: int, preview: bool, opened: bool = True) -> tuple:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch.slice(start, stop - start + preview))
        return ranges[start], opened, *[rows[start][field] for field in ORDER_FIELDS], preview, sink.getvalue().to_pybytes()

    for batch in batches:
        rows = batch.to_pylist()
        ranges = [bisect_right(bounds, _order(row)) for row in rows]
        runs = [(place, row["archive"]) for place, row in zip(ranges, rows)]
        starts = [i for i in range(len(rows)) if not i or runs[i] != runs[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            yield block(start, start, preview=True, opened=False)
            for at in range(start, end, BLOCK_ROWS):
                stop = min(at + BLOCK_ROWS, end)
                yield block(at, stop, preview=stop < end)


def merge_blocks(blocks: Iterator[tuple[bool, bool, bytes]]) -> Iterator[dict]:
    """Entries in order from ``(opened, more, entries)`` blocks that come by their first entry, unopened ones ahead.

    A run whose block is used up stands in the tree with the preview of its
    next one.  When that wins, no run holds anything smaller, so the next block
    to arrive is the one it stands for.
    """
    waiting = []
    for first in blocks:
        if first[0]:
            blocks = chain([first], blocks)
            break
        waiting.append(first)

    def entries(more: bool, content: bytes) -> Iterator[tuple[bool, dict]]:
        while True:
            rows = pa.ipc.open_stream(content).read_all().to_pylist()
            preview = rows.pop() if more else None
            yield from ((True, row) for row in rows)
            if preview is None:
                return
            yield False, preview
            _, more, content = next(blocks)

    merged = merge_runs([entries(more, content) for _, more, content in waiting], lambda entry: _order(entry[1]))
    return (row for real, row in merged if real)


def capture_histories(index: DataFrame, partitions: int | None = None) -> DataFrame:
    """``index`` in global order of URL key, time and page id: the history of each URL in sequence.

    Partitions follow each other in that order, and so do the rows in each.
    Ranges are cut by the full order, so the captures of one busy URL may
    spread over several.  Entries without a page id come first among equals,
    repeated ones all stay, and an empty index gives an empty result.
    """
    parts = partitions or int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(index, "capture-runs")
    bounds = _range_bounds(runs, parts)
    cut_fields = "part int, opened boolean, url_key string, captured string, page_id bigint, archive string, position bigint, more boolean, block binary"

    def cut(batches):
        kinds = {"int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, cut_fields.split(", "))])
        blocks = _cut_runs(batches, bounds)
        while rows := list(islice(blocks, 100)):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    def merge(batches):
        arriving = (
            (opened.as_py(), more.as_py(), block.as_py())
            for batch in batches
            for opened, more, block in zip(batch.column("opened"), batch.column("more"), batch.column("block"))
        )
        ordered = merge_blocks(arriving)
        while rows := list(islice(ordered, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, _arrow(INDEX_FIELDS))

    blocks = runs.mapInArrow(cut, cut_fields).repartitionById(parts, F.col("part"))
    return blocks.sortWithinPartitions("opened", *ORDER_FIELDS).select("opened", "more", "block").mapInArrow(merge, INDEX_FIELDS)
