"""Quality rules: plain limits on document statistics, then boosted trees over them.

Every statistic is taken over the whole text.  Two rules reject outright: too
few words, and too many words inside repeated three-word windows.  For the
rest, gradient-boosted trees learned from labelled documents decide.  They are
held to fall with statistics that only ever speak against a document (symbols,
repetition, shouting), so more noise can't rescue a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.llm.texts import SPACE_BYTES, Numbering, per_text, text_slices, utf8
from tripline.llm.trees import Trees, fit_trees

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Further statistics for the trees: shares of the words or characters.
SHARES = ("capitals", "punctuation", "ends", "lines", "distinct_words", "digits")
#: Features of the trees and whether the chance of good quality may only fall (-1) with them.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
    "capitals": -1, "punctuation": -1, "ends": 0, "lines": 0, "distinct_words": 0, "digits": 0,
}

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[SPACE_BYTES] = True
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _bytes_in(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


_SYMBOL, _SHOUT, _END = _bytes_in(b"#*$%&|<>"), _bytes_in(b"!?|;:=_~^@"), _bytes_in(b".")
_CAPITAL, _DIGIT = _bytes_in(bytes(range(65, 91))), _bytes_in(b"0123456789")


def _repeats(words: list[bytes]) -> tuple[int, int]:
    """Words inside three-word windows that occur at least twice, and distinct words."""
    number = Numbering()
    ids = np.array(list(map(number.__getitem__, words)), np.int64)
    if len(ids) < 4:
        return 0, len(number)
    if len(number) < 1 << 21:
        windows = (ids[:-2] << 42) | (ids[1:-1] << 21) | ids[2:]
    else:  # too many distinct words to pack three numbers
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    twice = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    inside = np.zeros(len(ids), bool)
    for shift in range(3):
        inside[twice + shift] = True
    return int(inside.sum()), len(number)


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` (whole numbers) and ``SHARES`` (per word or character) of each text; all 0 for a null."""
    data, offsets = utf8(texts)
    space = _IS_SPACE[data]
    opens = ~space & np.concatenate(([True], space[:-1]))[: len(data)]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[starts] = ~space[starts]
    count = lambda flags: per_text(flags, offsets)
    held = data.tobytes()
    rows = [held[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    repeats = np.array([_repeats(row.split()) for row in rows], np.int64).reshape(-1, 2)
    words, chars = count(opens), count(_STARTS_CHAR[data] & ~space)
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return {
        "n_words": words,
        "word_chars": chars,
        "n_symbols": count(_SYMBOL[data]),
        "n_dup_lines": np.array([_duplicate_lines(row) for row in rows], np.int64),
        "n_repeat_words": repeats[:, 0],
        "capitals": count(_CAPITAL[data]) / per_char,
        "punctuation": count(_SHOUT[data]) / per_word,
        "ends": count(_END[data]) / per_word,
        "lines": count(data == 10) / per_word,
        "distinct_words": repeats[:, 1] / per_word,
        "digits": count(_DIGIT[data]) / per_char,
    }


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` (of any type) and the statistics of every row; the text itself is left behind."""
    counts = [T.StructField(name, T.LongType()) for name in COUNTS]
    shares = [T.StructField(name, T.DoubleType()) for name in SHARES]
    schema = T.StructType([docs.schema["doc_id"], *counts, *shares])

    def measure(batches):
        for batch in text_slices(batches, text):
            found = statistics(batch.column(text))
            columns = [batch.column("doc_id"), *(pa.array(found[name]) for name in (*COUNTS, *SHARES))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", text).mapInArrow(measure, schema)


def _features(batch: dict[str, np.ndarray]) -> np.ndarray:
    """The columns of ``FEATURES`` from those of ``with_statistics``."""
    words = np.maximum(batch["n_words"], 1)
    return np.stack(
        [
            np.log1p(batch["n_words"]), batch["word_chars"] / words, batch["n_symbols"] / words,
            batch["n_dup_lines"] / words, batch["n_repeat_words"] / words, *(batch[name] for name in SHARES),
        ],
        1,
    ).astype(float)


@dataclass(frozen=True)
class QualityRules:
    """A text stands if it passes the limits and the trees give it at least ``threshold``."""

    trees: Trees
    threshold: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50


def learn_rules(
    docs: DataFrame, labels: DataFrame, text: str = "text", sample_rows: int = 40_000, threshold: float = 0.5
) -> QualityRules:
    """Trees fitted on at most about ``sample_rows`` labelled documents, drawn by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other values and nulls are left out.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = known.count()
    if rows > sample_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * sample_rows / rows))
    chosen = docs.select("doc_id", text).join(F.broadcast(known), "doc_id", "left_semi")  # bounded by sample_rows
    sample = with_statistics(chosen, text).join(F.broadcast(known), "doc_id").toPandas()
    x = _features({name: sample[name].to_numpy() for name in (*COUNTS, *SHARES)})
    return QualityRules(fit_trees(x, sample["quality"].to_numpy(float), list(FEATURES.values())), threshold)


def _judge(found: dict[str, np.ndarray], rules: QualityRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each text fails the limits, its chance by the trees, and whether it is kept."""
    too_repetitive = 100 * found["n_repeat_words"] > rules.max_repeated_percent * found["n_words"]
    failed = (found["n_words"] < rules.min_words) | too_repetitive
    quality = rules.trees.probability(_features(found))
    return failed, quality, ~failed & (quality >= rules.threshold)


def judge_quality(docs: DataFrame, rules: QualityRules, text: str = "text") -> DataFrame:
    """``doc_id``, ``COUNTS``, ``base_failed``, ``quality`` (the trees' chance) and ``kept`` for every row.

    Null and empty texts have no words and fail the limits.  Repeated rows each
    get a row.  Rules learned without labels give every text the same chance
    (one half), so only the limits decide.
    """
    counts = [T.StructField(name, T.LongType()) for name in COUNTS]
    verdict = [("base_failed", T.BooleanType()), ("quality", T.DoubleType()), ("kept", T.BooleanType())]
    schema = T.StructType([docs.schema["doc_id"], *counts, *(T.StructField(*field) for field in verdict)])

    def judge(batches):
        for batch in text_slices(batches, text):
            found = statistics(batch.column(text))
            columns = [*(found[name] for name in COUNTS), *_judge(found, rules)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], schema.names)

    return docs.select("doc_id", text).mapInArrow(judge, schema)


def keep_good(docs: DataFrame, rules: QualityRules, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text the rules keep."""

    def keep(batches):
        for batch in text_slices(batches, text):
            yield batch.filter(pa.array(_judge(statistics(batch.column(text)), rules)[2]))

    return docs.mapInArrow(keep, docs.schema)
