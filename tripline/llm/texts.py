"""Working on whole texts in bounded batches.

Operators of this package read texts as Arrow batches inside ``mapInArrow``.
A batch may hold thousands of long texts, so every operator walks it in slices
of about a megabyte: peak memory then depends on the longest single text and
not on the batch size Spark happens to pick.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = np.array([32, 9, 10, 11, 12, 13], np.uint8)


def text_slices(
    batches, column: str = "text", max_bytes: int = SLICE_BYTES, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``max_bytes``; one longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = np.cumsum(text_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            stop = min(stop, start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_lengths(column: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; 0 for a null."""
    return np.diff(utf8(column)[1])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the ``n + 1`` offsets that delimit them; a null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` (one value per byte) within each text, right for empty texts too."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``data[start : start + length]`` one after another."""
    lengths = lengths.astype(np.int64)
    ends = np.cumsum(lengths)
    shift = np.repeat(starts.astype(np.int64) - (ends - lengths), lengths)
    return data[shift + np.arange(len(shift))]


class Numbering(dict):
    """Numbers keys in the order they are first looked up: ``list(map(n.__getitem__, keys))``."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def clear_name(wanted: str, taken) -> str:
    """``wanted``, with underscores put before it until no column of ``taken`` has the name (in any case)."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted = f"_{wanted}"
    return wanted
