"""Byte-level BPE encoding and decoding with a ranked vocabulary.

The split pattern of such vocabularies is a small automaton over character
classes.  Instead of running a regular expression, each character becomes a
table that maps the automaton's state before it to the state after it.  Those
tables compose associatively, so blocks of a text are composed side by side,
a scan over the blocks gives the state each one starts in, and the piece
boundaries follow.  Pieces are then merged once per distinct piece.
"""

from __future__ import annotations

import base64
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripline.llm.merges import PieceIds, Pairs, merge
from tripline.llm.texts import gather, text_slices

#: Kinds of characters.  BLANK ends its run of white space and stands alone, SPACE is a plain
#: space that joins what follows, SHORT and LONG are apostrophes before one or two letters of a contraction.
LETTER, DIGIT, OTHER, WHITE, BLANK, SPACE, SHORT, LONG = range(8)
#: States: within a run (as above, 0 to 3), after a joining space, one or two letters before the end of a contraction, at a fresh start.
JOINING, ONE_LEFT, TWO_LEFT, FRESH = 5, 6, 7, 8
STATES = 9
BLOCK = 64
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a character of ``kind``, and whether a piece starts at it."""
    if kind > LONG:  # first of a text
        state, kind = FRESH, kind - LONG - 1
    if state in (ONE_LEFT, TWO_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else FRESH), False
    plain = OTHER if kind in (SHORT, LONG) else kind
    if state == JOINING or state == plain:
        return plain, False
    return {BLANK: FRESH, SPACE: JOINING, SHORT: ONE_LEFT, LONG: TWO_LEFT}.get(kind, kind), True


_TABLE = [_step(state, kind) for kind in range(16) for state in range(STATES)]
_NEXT = np.array([after for after, _ in _TABLE], np.uint8)
_STARTS = np.array([starts for _, starts in _TABLE], bool)


@lru_cache(1)
def _classes() -> np.ndarray:
    """Letter, digit, other or white space for every code point."""
    major = {"L": LETTER, "N": DIGIT}
    classes = np.fromiter((major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    classes[WHITE_SPACE] = WHITE
    return classes


def _kinds(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The kind of each character, plus 8 at the first of each text (whose positions are ``first``)."""
    kind = _classes()[points]
    last = np.zeros(len(points), bool)
    last[first[1:] - 1] = last[-1:] = True
    white = kind == WHITE
    ends_run = white & ~last & ~np.append(white[1:], True)
    kind[ends_run] = np.where(points[ends_run] == 32, SPACE, BLANK)
    quote = np.flatnonzero((points == 39) & ~last)
    after = points[quote + 1]
    kind[quote[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT
    quote = quote[~last[quote + 1]]
    two = points[quote + 1] * 256 + np.minimum(points[quote + 2], 255)
    kind[quote[np.isin(two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    kind[first] += 8
    return kind


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions in ``points`` (code points of texts one after another) at which a piece starts."""
    if not len(points):
        return np.zeros(0, np.int64)
    rows = -(-len(points) // BLOCK)
    column = np.zeros(rows * BLOCK, np.uint8)
    column[: len(points)] = _kinds(points, first) * np.uint8(STATES)
    column = np.ascontiguousarray(column.reshape(rows, BLOCK).T)
    through = np.tile(np.arange(STATES, dtype=np.uint8), (rows, 1))
    for kinds in column:
        through = _NEXT[kinds[:, None] + through]
    reach = 1
    while reach < rows:  # compose each block with all before it
        through[reach:] = np.take_along_axis(through[reach:], through[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.concatenate((np.array([FRESH], np.uint8), through[:-1, FRESH]))
    starts = np.empty((BLOCK, rows), bool)
    for at, kinds in enumerate(column):
        cell = kinds + state
        starts[at], state = _STARTS[cell], _NEXT[cell]
    return np.flatnonzero(starts.T.ravel()[: len(points)])


class ByteBpe:
    """Encoder and decoder for the ranks in ``vocabulary``: lines of a base64 token and its rank."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        ordered = sorted(self.ranks, key=self.ranks.get)
        self.token_bytes, self.token_starts, self.token_lengths = self._table(ordered, self.ranks.values())
        splits = np.array(
            [
                (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
                for token, rank in self.ranks.items()
                for cut in range(1, len(token))
                if token[:cut] in self.ranks and token[cut:] in self.ranks
            ],
            np.int64,
        ).reshape(-1, 3)
        self.pairs = Pairs(splits[:, 0], splits[:, 1], splits[:, 2], splits[:, 2])
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.piece_ids = PieceIds(self._encode_pieces)

    @staticmethod
    def _table(tokens: list[bytes], ids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.zeros(max(ids) + 1, np.int64)
        lengths[sorted(ids)] = [len(t) for t in tokens]
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        held = [p.encode() for p in pieces]
        whole = np.array([self.ranks.get(p, -1) for p in held])
        rest = [p for p, rank in zip(held, whole) if rank < 0]
        if not rest:
            return whole, np.ones(len(whole), np.int64)
        merged, counts = merge(
            self.single[np.frombuffer(b"".join(rest), np.uint8)], np.array([len(p) for p in rest]), self.pairs
        )
        lengths = np.ones(len(whole), np.int64)
        lengths[whole < 0] = counts
        ids = np.repeat(whole, lengths)
        ids[ids < 0] = merged
        return ids, lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and the offsets (one more than texts) that delimit each text's ids."""
        joined = "".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        first = np.unique(np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(texts)])
        starts = piece_starts(points, first[first < len(points)])  # empty texts at the end start nothing
        bounds = [*starts.tolist(), len(joined)]
        ids, lengths = self.piece_ids([joined[a:b] for a, b in zip(bounds, bounds[1:])])
        upto = np.concatenate(([0], np.cumsum(lengths)))
        return ids, upto[np.concatenate(([0], np.searchsorted(starts, ends)))]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes the ids stand for, and the offset of each id's bytes (one more than ids)."""
        lengths = self.token_lengths[ids]
        return gather(self.token_bytes, self.token_starts[ids], lengths), np.concatenate(([0], np.cumsum(lengths)))


@lru_cache(2)
def coder(vocabulary: bytes) -> ByteBpe:
    """One encoder per vocabulary and Python worker; workers are reused between tasks."""
    return ByteBpe(vocabulary)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file as bytes: a megabyte or so, which travels to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``byte_ends``, the offset in the UTF-8 text at which each id's bytes end.

    A null or empty text has no ids.  Columns named ``ids`` or ``byte_ends`` are replaced.
    """
    kept = docs.drop("ids", "byte_ends")
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("byte_ends", T.ArrayType(T.LongType()))])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        bpe = coder(shared.value)
        for batch in text_slices(batches, text):
            ids, offsets = bpe.encode([t or "" for t in batch.column(text).to_pylist()])
            ends = bpe.decode(ids)[1]
            local = ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)) for values in (ids, local)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], schema.names)

    return kept.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the list of ``ids`` stands for; empty for a null list."""
    schema = T.StructType([*encoded.schema.fields, T.StructField(into, T.BinaryType())])
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        bpe = coder(shared.value)
        for batch in batches:
            texts = [bpe.decode(np.array(row or [], np.int64))[0].tobytes() for row in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], schema.names)

    return encoded.mapInArrow(decode, schema)
