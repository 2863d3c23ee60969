"""Aligning the tokens that two tokenizers give for the same text.

Both token sequences cover the same bytes, so they are compared by where their
tokens end.  The two sorted lists of ends are merged; cutting the merge along
evenly spaced diagonals (each found by a binary search) gives pieces of equal
work that need nothing from each other, however long the text is.  A piece
emits the pairs of tokens that overlap.  Where both sequences end together a
group closes; a group or pair that a cut divides is put together again.

How often two ids overlap in the whole corpus is counted over distinct pairs
per slice of texts, so a frequent pair is one row per slice in the shuffle.
What is stored has a row per text, never one for a slice: Spark holds thousands
of rows at once when it reads them back.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.texts import gather, text_slices
from tripline.operators.storage import stored

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token ends that one piece of a merge takes from both sides together.
PIECE = 1 << 16
#: Bytes of text whose distinct pairs are counted together.
SLICE_BYTES = 2 << 20
#: Bytes of text that are encoded at once.
PART_BYTES = 1 << 19
#: A pair of ids is one number, the second id in the lower bits.
SHIFT = 32


class Tokens:
    """Encodes texts and knows the bytes of each id."""

    def __init__(self, encode, token_bytes: list[bytes]):
        self.encode = encode
        self.lengths = np.array([len(t) for t in token_bytes], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.held = np.frombuffer(b"".join(token_bytes), np.uint8)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """All ids, the number of ids of each text, and the bytes each text's ids stand for."""
        found = [np.array(self.encode(t), np.int64) for t in texts]
        ids = np.concatenate([np.zeros(0, np.int64), *found])
        upto = np.cumsum([0, *(int(self.lengths[i].sum()) for i in found)]).tolist()
        data = gather(self.held, self.starts[ids], self.lengths[ids]).tobytes()
        return ids, np.array([len(i) for i in found], np.int64), [data[a:b] for a, b in zip(upto, upto[1:])]


@lru_cache(2)
def byte_level_tokens(ranks: bytes) -> Tokens:
    """Tokens of a byte-level vocabulary: lines of a base64 token and its rank. No string counts as special."""
    held = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=held, special_tokens={})
    known = {rank: token for token, rank in held.items()}
    return Tokens(coder.encode_ordinary, [known.get(rank, b"") for rank in range(max(known) + 1)])


@lru_cache(2)
def piece_tokens(model: bytes) -> Tokens:
    """Tokens of a SentencePiece model, whose pieces write a space as U+2581 and single bytes as ``<0xHH>``."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    as_bytes = [bytes([int(p[3:5], 16)]) if coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Tokens(coder.encode, as_bytes)


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a merge of the sorted ``a`` and ``b`` (equals: ``a`` first) stands after every ``piece`` steps."""
    step = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(step - len(b), 0), np.minimum(step, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        searching = low < high
        taken = np.zeros(len(step), bool)
        taken[searching] = a[middle[searching]] <= b[step[searching] - middle[searching] - 1]
        low, high = np.where(searching & taken, middle + 1, low), np.where(searching & ~taken, middle, high)
    return low, step - low


def _merge_piece(a: np.ndarray, b: np.ndarray, i: int, j: int) -> np.ndarray:
    """The pair of tokens that each step of this piece lies in; ``i`` and ``j`` steps of ``a`` and ``b`` came before."""
    pairs = np.empty((2, len(a) + len(b)), np.int64)
    own = np.arange(len(a))
    before = np.searchsorted(b, a, "left")
    pairs[:, own + before] = own + i, before + j
    own = np.arange(len(b))
    upto = np.searchsorted(a, b, "right")
    # Where both end together, the token of ``a`` that has just been passed is still the one overlapped.
    tied = (upto > 0) & (a[np.maximum(upto - 1, 0)] == b) if len(a) else np.zeros(len(b), bool)
    pairs[:, own + upto] = upto - tied + i, own + j
    return pairs


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two sequences given by their sorted ends, which finish together.

    Returns the tokens' numbers in ``a`` and in ``b``, and whether both end there.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    i, j = merge_cuts(a, b, piece)
    parts = []
    for i0, i1, j0, j1 in zip(i.tolist(), i[1:].tolist(), j.tolist(), j[1:].tolist()):
        pairs = _merge_piece(a[i0:i1], b[j0:j1], i0, j0)
        if i0 and j0 < j1 and a[i0 - 1] == b[j0]:
            pairs[0, 0] = i0 - 1  # this common end was cut in two
        parts.append(pairs)
    pairs = np.concatenate(parts, 1)
    # A common end is two steps in the same pair; any other end is one.
    again = (pairs[:, 1:] == pairs[:, :-1]).all(0)
    last, common = np.append(~again, True), np.append(False, again)
    return pairs[0, last], pairs[1, last], common[last]


def _written_places(tokens: int, closes: np.ndarray, others_before: np.ndarray) -> np.ndarray:
    """Places of one side's tokens in the written groups: own number plus the other side's tokens written before."""
    own = np.arange(tokens)
    return own + others_before[np.searchsorted(closes, own, "left")]


class GroupWriter:
    """Writes aligned groups as text: ``a1,a2|b1;a3|b2,b3`` with ids in decimals."""

    def __init__(self, ids: int):
        self.signs = [f"{n}{sign}" for n in range(ids) for sign in (",", "|", ";")]

    def write(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, texts: np.ndarray) -> list[str]:
        """``a_last, b_last``: the tokens that close a group; ``texts``: written ids per text."""
        a_sign, b_sign = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_sign[a_last], b_sign[b_last] = 1, 2
        symbols = np.empty(len(a) + len(b), np.int64)
        symbols[_written_places(len(a), a_last, np.concatenate(([0], b_last + 1)))] = a * 3 + a_sign
        symbols[_written_places(len(b), b_last, a_last + 1)] = b * 3 + b_sign
        upto = np.concatenate(([0], np.cumsum(texts))).tolist()
        return ["".join(map(self.signs.__getitem__, symbols[s:e].tolist()))[:-1] for s, e in zip(upto, upto[1:])]


#: ``links`` holds the number of each link's pair among the distinct pairs of the slice. Those pairs are dealt
#: evenly to the slice's rows: ``pair`` and ``times`` have the ones from number ``first`` on.
_ALIGNED = (
    "slice bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, written string, "
    "links array<int>, first int, pair array<bigint>, times array<bigint>"
)


def align_texts(texts: list[str | None], a_tokens: Tokens, b_tokens: Tokens, writer: GroupWriter, keep_groups: bool) -> tuple:
    """The pair of ids of every link, then per text the numbers of tokens on both sides, groups and links, and its groups' digest.

    With ``keep_groups`` the groups themselves follow the digest on a second line.
    """
    texts = [t or "" for t in texts]
    a, n_a, a_bytes = a_tokens.ids([f" {t}" if t else "" for t in texts])
    b, n_b, b_bytes = b_tokens.ids(texts)
    whole = np.array([bool(t) and x == y == b" " + t.encode() for t, x, y in zip(texts, a_bytes, b_bytes)], bool)
    a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
    n_a, n_b = n_a * whole, n_b * whole
    at_a, at_b, common = overlaps(np.cumsum(a_tokens.lengths[a]), np.cumsum(b_tokens.lengths[b]))
    text = np.repeat(np.arange(len(texts)), n_a)[at_a]
    written = writer.write(a, b, at_a[common], at_b[common], n_a + n_b)
    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in written]
    n_groups, n_links = (np.bincount(of, minlength=len(texts)) for of in (text[common], text))
    return (a[at_a] << SHIFT) | b[at_b], n_a, n_b, n_groups, n_links, list(map("\n".join, zip(digests, written))) if keep_groups else digests


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, keep_groups: bool = False) -> DataFrame:
    """One row per document with the alignment of its byte-level tokens (A) and pieces (B).

    ``n_a, n_b``: tokens; ``n_groups``: groups between common ends; ``n_links``:
    pairs of overlapping tokens; ``groups_sha256``: digest of the written
    groups, which ``keep_groups`` returns too as ``groups``.  A pair's count is
    the number of links of the whole corpus that hold its ids: ``count_sum``
    adds it up over the links, and ``n_best`` are the links whose count is the
    highest any A id has with their B id.

    Both tokenizers read the text with one space before it.  A null or empty
    text, or one that either tokenizer does not give back byte by byte, has no
    tokens: all numbers are 0 and the digest is empty.  Other columns of
    ``docs`` are not read; repeated rows are counted and returned each.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((ranks, model))

    def align(batches):
        ranks, model = shared.value
        a_tokens, b_tokens = byte_level_tokens(ranks), piece_tokens(model)
        writer = GroupWriter(max(len(a_tokens.lengths), len(b_tokens.lengths)))
        first_slice = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_slices(batches, max_bytes=SLICE_BYTES), first_slice):
            parts = [
                align_texts(part.column("text").to_pylist(), a_tokens, b_tokens, writer, keep_groups)
                for part in text_slices([batch], max_bytes=PART_BYTES)  # tokens take many times the room of their text
            ]
            met, *numbers = (np.concatenate(column) for column in list(zip(*parts))[:-1])
            pair, links, times = np.unique(met, return_inverse=True, return_counts=True)
            written = pa.array([text for part in parts for text in part[-1]], pa.string())
            upto = np.concatenate(([0], np.cumsum(numbers[-1]))).astype(np.int32)
            dealt = (np.arange(batch.num_rows + 1) * len(pair) // batch.num_rows).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(batch.num_rows, number)), batch.column("doc_id"), *map(pa.array, numbers), written,
                    pa.ListArray.from_arrays(upto, links.astype(np.int32)), pa.array(dealt[:-1]),
                    *(pa.ListArray.from_arrays(dealt, held) for held in (pair, times)),
                ],
                [f.split()[0] for f in _ALIGNED.split(", ")],
            )

    texts = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(align, _ALIGNED), "aligned-tokens")
    met = texts.select("slice", "first", F.posexplode(F.arrays_zip("pair", "times"))).select(
        "slice", (F.col("first") + F.col("pos")).alias("number"), "col.pair", "col.times"
    )
    totals = met.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.expr(f"pair & {(1 << SHIFT) - 1}"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))  # a row per id of the vocabulary at most
    judged = totals.join(F.broadcast(highest), "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = met.select("slice", "number", "pair").join(judged, "pair").select(F.col("slice").alias("of_slice"), "number", "total", "best")
    own = texts.select("slice", "doc_id", "n_a", "n_b", "n_groups", "n_links", "written", "links")

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Both for one slice."""
        number = answers.column("number").to_numpy()
        links = pc.list_flatten(texts.column("links")).to_numpy()
        upto = np.concatenate(([0], np.cumsum(texts.column("n_links").to_numpy())))
        texts = texts.drop_columns(["slice", "links"])
        for name, column in (("n_best", "best"), ("count_sum", "total")):
            values = np.zeros(len(number), np.int64)
            values[number] = answers.column(column).to_numpy()
            texts = texts.append_column(name, pa.array(np.diff(np.concatenate(([0], np.cumsum(values[links])))[upto])))
        return texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "written"])

    aligned = own.groupBy("slice").cogroup(answers.groupBy("of_slice")).applyInArrow(
        add_up,
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, written string",
    )
    rows = aligned.withColumn("groups_sha256", F.substring_index("written", "\n", 1))
    if keep_groups:
        rows = rows.withColumn("groups", F.expr("substr(written, instr(written, '\n') + 1)"))
    return rows.drop("written")
