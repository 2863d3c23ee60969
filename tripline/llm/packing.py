"""Packing tokenised documents into fixed-length sequences with little waste.

Each document's ids end with an end mark; only documents longer than a
sequence are cut.  Which pieces share a sequence depends on their lengths
alone, and there are at most as many lengths as a sequence has places.  So the
plan is made on the count of pieces per length: a bin is filled greedily with
the longest pieces that fit, then its smallest piece gives way to two others
where these fill the gap better, and the same combination is used again as
long as pieces of its lengths last.  Every piece then finds its place from its
length and its rank among the pieces of that length, so the whole corpus is
packed as one while tasks only ever see their own rows.
"""

import json
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.merges import PieceIds, Pairs, merge
from tripline.llm.texts import text_slices
from tripline.operators.storage import stored

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordBpe:
    """Ids of a lower-casing byte-pair vocabulary with word ends, given as its ``tokenizers`` JSON file.

    White space only separates words in such a vocabulary, so each stretch
    between blanks is encoded once while it is remembered.
    """

    def __init__(self, vocabulary: bytes):
        model = json.loads(vocabulary)["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        sides = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.pairs = Pairs(sides[:, 0], sides[:, 1], np.arange(len(sides)), sides[:, 2])
        # Visible bytes stand for themselves in the vocabulary, the others for characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {b: chr(b) for b in visible}
        signs |= {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in signs)}
        self.inner = np.array([ids[signs[b]] for b in range(256)])
        self.last = np.array([ids[signs[b] + suffix] for b in range(256)])
        self.stretch_ids = PieceIds(self._encode_stretches)

    def _encode_stretches(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces, counts = [], []
        for stretch in stretches:
            text = stretch.decode()
            if not text.isascii():
                text = unicodedata.normalize("NFC", text)
            # Letter by letter: lower-casing a whole word would treat a last sigma apart.
            found = WORD.findall("".join(map(str.lower, text)) if "Σ" in text else text.lower())
            pieces += [w.encode() for w in found]
            counts.append(len(found))
        lengths = np.array([len(p) for p in pieces], np.int64)
        held = np.frombuffer(b"".join(pieces), np.uint8)
        symbols, ends = self.inner[held], np.cumsum(lengths) - 1
        symbols[ends] = self.last[held[ends]]
        ids, per_piece = merge(symbols, lengths, self.pairs)
        upto = np.concatenate(([0], np.cumsum(per_piece)))
        bounds = upto[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
        return ids, np.diff(bounds)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and the offsets (one more than texts) that delimit each text's ids."""
        split = [t.split() for t in texts]
        ids, lengths = self.stretch_ids([stretch for text in split for stretch in text])
        upto = np.concatenate(([0], np.cumsum(lengths)))
        return ids, upto[np.concatenate(([0], np.cumsum([len(text) for text in split], dtype=np.int64)))]


@lru_cache(2)
def word_coder(vocabulary: bytes) -> WordBpe:
    """One encoder per vocabulary and Python worker; workers are reused between tasks."""
    return WordBpe(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids`` of every piece of every document.

    A document is its ids and the end mark; a null or empty text is the mark
    alone.  Pieces hold ``capacity`` ids, the last one what is left.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    def cut(batches):
        bpe = word_coder(shared.value)
        for batch in text_slices(batches):
            ids, offsets = bpe.encode([(t or "").encode() for t in batch.column("text").to_pylist()])
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            begins = offsets + np.arange(len(offsets))
            lengths = np.diff(begins)
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, lengths[row] - start)
            first = begins[row] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            columns = [
                batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64()),
            ]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array([*first, len(ids)], pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in fields.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, fields)


def plan_bins(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often each is used, for ``counts[n]`` pieces of length ``n``.

    The capacity is the largest length that ``counts`` covers.
    """
    left, capacity, plan = counts.copy(), len(counts) - 1, []
    lengths = np.arange(capacity + 1)

    def longest_up_to(room):  # for each room from 0 on, the longest length still there that fits, or 0
        return np.maximum.accumulate(np.where(left[: room + 1] > 0, lengths[: room + 1], 0))

    while left.any():
        held, gap = [], capacity
        while gap:
            fits = int(longest_up_to(gap)[-1])
            if not fits:
                break
            times = min(int(left[fits]), gap // fits) if held else 1
            held += [fits] * times
            left[fits] -= times
            gap -= fits * times
        if gap and len(held) > 1:
            room = gap + held[-1]
            one = longest_up_to(room)
            two = one[room - lengths[: room + 1]]
            twice = (two == lengths[: room + 1]) & (left[two] < 2)
            total = np.where((left[: room + 1] > 0) & (two > 0) & ~twice, lengths[: room + 1] + two, 0)
            best = int(total.argmax())
            if total[best] > held[-1]:
                left[held[-1]] += 1
                held[-1:] = [best, int(two[best])]
                left[held[-2]] -= 1
                left[held[-1]] -= 1
        used, times_each = np.unique(held, return_counts=True)
        again = int((left[used] // times_each).min())
        left[used] -= again * times_each
        plan.append((tuple(held), 1 + again))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int):
    """For ranks within each length: where stretches of them begin, their first sequence and their offset in it."""
    per_length: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = np.zeros(capacity + 1, np.int64), 0
    for held, times in plan:
        offset = 0
        for length in held:
            per_length.setdefault(length, []).append((int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in per_length.items()}


def pack(pieces: DataFrame, capacity: int = 2048, spread: int = 256, part_rows: int = 16_384) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each is placed.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``), and
    must return the same rows when read twice.  Ranks within a length are
    counted in ``spread`` parts or more, as many as leave about ``part_rows``
    pieces of the commonest length in each, so a part stays small however many
    pieces there are: 128 MB where the pieces carry their ids.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    parts = max(spread, -(-int(counts.max()) // part_rows))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    tally = stored(dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_bins(counts), capacity))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = tally.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("_rank", within - 1).join(before, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    @F.pandas_udf("struct<sequence_id bigint, offset bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for own in np.unique(length):
            rows = np.flatnonzero(length == own)
            table = places.value[int(own)]
            at = np.searchsorted(table[:, 0], rank.to_numpy()[rows], "right") - 1
            out[rows, 0] = table[at, 1] + rank.to_numpy()[rows] - table[at, 0]
            out[rows, 1] = table[at, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")
